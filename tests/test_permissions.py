"""Permission rules on hand-made folders, grants and members."""

import datetime as dt

from shelfdocs.operators import permissions
from shelfdocs.sources.tables import SCHEMAS

TS = dt.datetime(2026, 1, 1)


def test_own_grants_replace_inherited_ones(spark):
    # Invented library, groups and people used only for this test.
    chunks = spark.createDataFrame([
        ({"id": "d1", "fullName": "Shared Documents/Inspections/West/a.pdf", "lastModified": TS}, 0, "t", TS),
        ({"id": "d2", "fullName": "Shared Documents/Planograms/b.pdf", "lastModified": TS}, 0, "t", TS),
        ({"id": "d3", "fullName": "Shared Documents/Closed/c.pdf", "lastModified": TS}, 0, "t", TS),
        ({"id": "d4", "fullName": "Shared Documents/InspectionsX/d.pdf", "lastModified": TS}, 0, "t", TS)],
        SCHEMAS["docs_chunks"])
    grants = spark.createDataFrame([
        ("Shared Documents", "Everyone", "Read", TS), ("Shared Documents/Inspections/", "Safety", "Read", TS),
        ("Shared Documents/Inspections", "Safety", "Edit", TS), ("Shared Documents/Closed", None, None, TS)],
        SCHEMAS["folder_grants"])
    members = spark.createDataFrame([
        ("Everyone", "i:1", " Ann@Corp.example", "Ann"), ("Safety", "i:2", "bo@corp.example", "Bo"),
        ("Safety", "i:3", None, "NoMail"), ("Safety", "i:2", "BO@corp.example ", "Bo")],
        SCHEMAS["group_members"])
    direct = spark.createDataFrame([("d3", " Cy@corp.example", "Read", TS), ("zz", "x@corp.example", "Read", TS)],
                                   SCHEMAS["direct_grants"])
    groups = {(r.file_id, r.group_name, r.governing_folder) for r in
              permissions.effective_groups(chunks, grants).collect()}
    assert groups == {("d1", "Safety", "Shared Documents/Inspections"),
                      ("d2", "Everyone", "Shared Documents"), ("d4", "Everyone", "Shared Documents")}
    readers = {r.file_id: list(r.user_emails) for r in
               permissions.document_readers(chunks, grants, members, direct).collect()}
    assert readers == {"d1": ["bo@corp.example"], "d2": ["ann@corp.example"], "d3": ["cy@corp.example"],
                       "d4": ["ann@corp.example"]}
    audit = {r.folder_path: r for r in permissions.permission_audit(chunks, grants, members).collect()}
    assert audit["Shared Documents/Closed"].has_own_grants and audit["Shared Documents/Closed"].group_names == []
    assert audit["Shared Documents/Inspections/West"].governing_folder == "Shared Documents/Inspections"
    assert not audit["Shared Documents/Inspections/West"].has_own_grants
    assert audit["Shared Documents/Inspections"].member_count == 1


def test_a_document_known_by_two_names_keeps_the_readers_of_both_folders(spark):
    # Invented library, groups and people used only for this test.
    chunks = spark.createDataFrame([
        ({"id": "d1", "fullName": "A/a.pdf", "lastModified": TS}, 0, "t", TS),
        ({"id": "d1", "fullName": "B/a.pdf", "lastModified": TS}, 1, "t", TS),
        ({"id": "d2", "fullName": "loose.pdf", "lastModified": TS}, 0, "t", TS)], SCHEMAS["docs_chunks"])
    grants = spark.createDataFrame([("A", "Left", "Read", TS), ("B", "Right", "Read", TS)],
                                   SCHEMAS["folder_grants"])
    members = spark.createDataFrame([
        ("Left", "i:1", "ann@corp.example", "Ann"), ("Right", "i:1", "ann@corp.example", "Ann"),
        ("Right", "i:2", "bo@corp.example", "Bo")], SCHEMAS["group_members"])
    direct = spark.createDataFrame([
        ("d1", "Ann@corp.example", "Read", TS), ("d1", "al@corp.example", "Read", TS), ("d2", None, "Read", TS)],
        SCHEMAS["direct_grants"])
    readers = {r.file_id: list(r.user_emails) for r in
               permissions.document_readers(chunks, grants, members, direct).collect()}
    assert readers == {"d1": ["al@corp.example", "ann@corp.example", "bo@corp.example"], "d2": []}
