"""Hand-made rows for the rules that are easy to get wrong."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfdocs.operators import metrics, skew, structured
from shelfdocs.sources import staged
from shelfdocs.sources.tables import SCHEMAS

TS = dt.datetime(2026, 3, 1, 12, 0)


def landing(spark, rows):
    """Landing rows from (file_id, doc_type, payload-or-None[, error]) tuples."""
    out = []
    for i, r in enumerate(rows):
        fid, typ, payload = r[:3]
        err = r[3] if len(r) > 3 else None
        text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        out.append((fid, f"{fid}.pdf", f"{fid}_{fid}.pdf", typ, text, None, err, "m1", TS))
    return spark.createDataFrame(out, SCHEMAS["doc_extract_raw"])


def test_findings_zip_to_the_shortest_array(spark):
    raw = landing(spark, [
        ("a", "INSPECTION", {"store_number": "#1", "findings": {"Severity": ["Major", "Minor", "Critical"],
                                                               "Description": ["d1", "d2", "d3"],
                                                               "Corrective Action": ["c1"]}}),
        ("b", "INSPECTION", {"store_number": "#2", "findings": {"Severity": ["Major"], "Description": ["d"],
                                                               "Corrective Action": []}}),
        ("c", "INSPECTION", {"store_number": "#3", "findings": {"Severity": ["Major"], "Description": ["d"]}}),
        ("d", "INSPECTION", {"store_number": "#4", "findings": {"Severity": "Major", "Description": ["d"],
                                                               "Corrective Action": ["c"]}}),
    ])
    rows = structured.inspection_findings(raw).collect()
    assert [(r.file_id, r.finding_index, r.severity) for r in rows] == [("a", 0, "Major")]


def test_error_and_unparseable_rows_stay_in_one_row_tables(spark):
    raw = landing(spark, [("a", "MAINTENANCE", None, "model failed"), ("b", "MAINTENANCE", '{"store_number": "#1",'),
                          ("c", "MAINTENANCE", {"store_number": " #1004 ", "status": "Open"})])
    rows = {r.file_id: r for r in structured.maintenance_orders(raw).collect()}
    assert rows["a"].store_number is None and rows["b"].wo_number is None
    assert rows["c"].store_number == " 1004 " and rows["c"].status == "Open"


def test_store_measures_do_not_fan_out(spark):
    insp = {"store_number": "#5", "findings": {"Severity": ["Major"] * 3, "Description": ["x", "y", "z"],
                                               "Corrective Action": [None] * 3}}
    raw = landing(spark, [("i", "INSPECTION", insp), ("m1", "MAINTENANCE", {"store_number": "5", "status": "OPEN"}),
                          ("m2", "MAINTENANCE", {"store_number": "#5", "status": "CLOSED"})])
    t = structured.structured_tables(raw)
    row = metrics.related_metrics(t["inspection_findings"], t["maintenance_orders"], t["incident_reports"],
                                  t["planogram_findings"]).collect()[0]
    assert (row.finding_count, row.inspection_count, row.order_count, row.open_order_count) == (3, 1, 2, 1)


def test_metric_query_resolves_synonyms_and_rejects_unknown_names(spark):
    raw = landing(spark, [("m", "MAINTENANCE", {"store_number": "#5", "category": "HVAC", "priority": "HIGH",
                                                "status": "OPEN"})])
    orders = structured.maintenance_orders(raw)
    row = metrics.metric_query(orders, "maintenance_orders", ["Store #", "trade"], ["backlog", "total orders"],
                               {"urgency": "HIGH"}).collect()[0]
    assert (row.store_number, row.category, row.open_order_count, row.order_count) == ("5", "HVAC", 1, 1)
    try:
        metrics.metric_query(orders, "maintenance_orders", ["no such dimension"], ["ORDER_COUNT"])
    except KeyError:
        pass
    else:
        raise AssertionError("an unknown dimension must be an error")


def test_salted_join_equals_plain_join(spark):
    left = spark.range(0, 3000).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("a"))
    right = spark.range(0, 30).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("b"))
    salted = skew.salted_join(left, right, ["k"], hot_rows=500, salt_buckets=8)
    plain = left.join(right, ["k"])
    assert salted.count() == plain.count() == 30000
    assert salted.exceptAll(plain).count() == 0


def _staged(spark, items):
    return spark.createDataFrame([(p, TS, len(c), bytearray(c)) for p, c in items], SCHEMAS["staged_files"])


def test_document_text_reports_bad_files_as_rows(spark):
    df = _staged(spark, [("e_empty.pdf", b""), ("l_latin.pdf", "café".encode("latin-1")),
                         ("b_bom.pdf", b"\xef\xbb\xbfhello\r\n")])
    rows = {r.path: (r.text, r.error) for r in staged.document_text(df).collect()}
    assert rows == {"e_empty.pdf": (None, "empty"), "l_latin.pdf": (None, "not_utf8"),
                    "b_bom.pdf": ("﻿hello\r\n", None)}


def test_chunks_overlap_and_reassemble_the_text(spark):
    text = "".join(chr(0x61 + (i % 26)) for i in range(2345)) + "éè"
    docs = spark.createDataFrame([("p", text), ("q", ""), ("r", None)], "path string, text string")
    chunks = sorted(staged.chunk_documents(docs).collect(), key=lambda r: r.chunk_index)
    assert {r.path for r in chunks} == {"p"}
    rebuilt = "".join(r.chunk[:800] for r in chunks[:-1]) + chunks[-1].chunk
    assert rebuilt == text and all(len(r.chunk) <= 1000 for r in chunks)
