"""Document progress, extraction accuracy and inspection follow-up over made-up rows, worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfdocs.plans import progress, visits
from shelfdocs.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 3, 1, 12, 0)


def _landing(doc, doc_type, payload, minutes=0, error=None, version="v1"):
    text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    return (doc, f"{doc}.pdf", f"{doc}_{doc}.pdf", doc_type, text, None, error, version, NOON + dt.timedelta(minutes=minutes))


def test_written_dates(spark):
    cases = {"March 05, 2026": dt.date(2026, 3, 5), " march 5, 2026 19:15 AM": dt.date(2026, 3, 5),
             "2026-03-05T10:00": dt.date(2026, 3, 5), "February 30, 2026": None, "2026-02-30": None, "Mar 5, 2026": None,
             "on March 5, 2026": None, "0000-01-01": None, "OPEN": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", visits.written_date(F.col("text")))
    assert {r[0]: r[1] for r in rows.collect()} == cases


def test_what_followed_each_inspection(spark):
    def inspection(doc, store, day, *severities):
        n = len(severities)
        return _landing(doc, "INSPECTION", {"store_number": store, "inspection_date": day, "findings": {
            "Severity": severities, "Description": ["x"] * n, "Corrective Action": ["y"] * n}})

    def order(doc, store, day):
        return _landing(doc, "MAINTENANCE", {"store_number": store, "date_opened": day})

    def incident(doc, store, day):
        return _landing(doc, "INCIDENT", {"store_number": store, "incident_date": day})

    rows = [
        inspection("a", "#1", "March 1, 2026", "Critical", "Major", "Minor"),
        inspection("a", "#1", "March 1, 2026", "Critical", "Major", "Minor"),  # landed twice
        inspection("b", "1", "2026-03-10"),  # a visit without findings
        inspection("c", "1", "March 20, 2026", "Major", "major"),
        inspection("d", "2", "March 1, 2026", "Minor"), inspection("e", None, "March 1, 2026", "Critical"),
        inspection("f", "3", "someday", "Critical"),
        order("o1", "1", "March 1, 2026"), order("o1", "1", "March 2, 2026"),  # one order, two readings
        order("o2", "1", "March 10, 2026"), order("o3", "1", "February 1, 2026"), order("o4", "1", "2027-01-01"),
        order("o5", "2", "March 2, 2026"), order("o6", "1", None),
        incident("i1", "#1", "March 9, 2026 19:15 AM"), incident("i2", "1", "March 20, 2026"),
    ]
    found = visits.inspection_follow_up(spark.createDataFrame(rows, SCHEMAS["doc_extract_raw"]))
    day = dt.date
    assert sorted(map(tuple, found.collect())) == [
        ("1", day(2026, 3, 1), 2, 1, 1, day(2026, 3, 10), 0), ("1", day(2026, 3, 20), 1, 1, 1, None, None)]


def test_document_states(spark):
    ids = ["good", "bad", "typed", "odd", "listed", "alone"]
    chunks = spark.createDataFrame(
        [({"id": i, "fullName": f"Docs/{i}.pdf", "lastModified": NOON}, n, "text", NOON + dt.timedelta(days=n))
         for i in ids for n in (0, 0, 1)] + [({"id": None, "fullName": None, "lastModified": None}, 0, "x", NOON)],
        SCHEMAS["docs_chunks"])
    manifest = spark.createDataFrame([(f"{i}-{i}.pdf", "0", NOON) for i in ids if i != "alone"], SCHEMAS["file_hashes"])
    classified = spark.createDataFrame(
        [(i, f"{i}.pdf", f"{i}_{i}.pdf", t, None, NOON) for i, t in
         (("good", "INCIDENT"), ("bad", "INCIDENT"), ("typed", "INCIDENT"), ("typed", "UNKNOWN"), ("odd", "UNKNOWN"),
          ("gone", "INCIDENT"))], SCHEMAS["doc_classify_raw"])
    store = {"store_number": "1"}
    extracted = spark.createDataFrame(
        [_landing("good", "INCIDENT", None, 7, "timeout"), _landing("good", "INCIDENT", store, 60),
         _landing("bad", "INCIDENT", "{'store_number': '1'}", 8), _landing("gone", "INCIDENT", store)],
        SCHEMAS["doc_extract_raw"])
    found = progress.document_progress(chunks, manifest, classified, extracted).collect()
    assert {r.file_id: (r.state, r.in_time) for r in found} == {
        "good": ("structured", True), "bad": ("quarantined", False), "typed": ("awaiting_extraction", None),
        "odd": ("unknown_type", None), "listed": ("awaiting_classification", None), "alone": ("not_staged", None)}
    assert len(found) == len(ids) and {r.loaded_ts for r in found} == {NOON}


def test_extraction_accuracy_by_field(spark):
    def payload(store, date, severities, extra=None):
        return {"store_number": store, "inspection_date": date, "overall_result": None,
                "findings": {"Severity": severities, "Description": ["x"], **(extra or {})}}

    truth = spark.createDataFrame([_landing("a", "INSPECTION", payload("#1", "May 1, 2026", ["Major"]))],
                                  SCHEMAS["doc_extract_raw"])
    stored = spark.createDataFrame([
        _landing("a", "INSPECTION", payload(" 1 ", "may 1, 2026", ["Major"])),
        _landing("a", "INSPECTION", payload("2", None, ["Major "])),
        _landing("a", "INSPECTION", payload("1#", "May 1, 2026", ["Major"], {"Other": []}) | {"overall_result": "PASS"}),
        _landing("a", "INSPECTION", '{"store_number": "1"'), _landing("a", "INCIDENT", payload("1", "", [])),
        _landing("b", "INSPECTION", payload("1", "", [])), _landing("a", "INSPECTION", None, version="v2"),
    ], SCHEMAS["doc_extract_raw"])
    found = {(r.model_version, r.field): tuple(r)[3:] for r in progress.extraction_accuracy(stored, truth).collect()}
    assert found == {  # documents, matched, missing, invented, wrong
        ("v1", "store_number"): (4, 2, 1, 0, 1), ("v1", "inspection_date"): (4, 1, 2, 0, 1),
        ("v1", "overall_result"): (4, 3, 0, 1, 0), ("v1", "findings"): (4, 1, 1, 0, 2),
        ("v2", "store_number"): (1, 0, 1, 0, 0), ("v2", "inspection_date"): (1, 0, 1, 0, 0),
        ("v2", "overall_result"): (1, 1, 0, 0, 0), ("v2", "findings"): (1, 0, 1, 0, 0)}
