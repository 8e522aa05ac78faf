"""Ingest, refresh and streaming: reruns add nothing, crashes heal, streams equal batches."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfdocs.operators import structured
from shelfdocs.plans import ingest
from shelfdocs.sources.tables import Tables, table_path

AS_OF = dt.datetime(2026, 12, 31, 8, 0)
SEEDS = ("doc_classify_raw", "doc_extract_raw", "task_runs")


def _store(spark, root, folder, seeded=True):
    seeds = {n: [table_path(root, n)] for n in SEEDS} if seeded else {}
    return ingest.LandingStore(spark, folder, seeds)


def test_crash_between_appends_heals_on_next_run(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = _store(spark, sf_small, f"{scratch_dir}/landing")
    plan = ingest.plan_run(t.docs_chunks, t.file_hashes, t.staged_files, store.read("doc_classify_raw"),
                           store.read("doc_extract_raw"), AS_OF)
    # Only the classification append happened before the simulated crash.
    store.append("doc_classify_raw", plan.where("new_class").withColumn("classify_ts", F.col("run_ts")))
    healed = ingest.run_ingest(store, t.docs_chunks, t.file_hashes, t.staged_files, AS_OF)
    assert healed["doc_classify_raw"].count() == 0
    assert healed["doc_extract_raw"].count() == plan.where("extract").count()


def test_refresh_tables_replaces_and_counts(spark, sf_small, scratch_dir):
    raw = Tables(spark, sf_small).doc_extract_raw
    out = f"{scratch_dir}/tables"
    first = {r.table_name: r.row_count for r in ingest.refresh_tables(raw, out).collect()}
    second = {r.table_name: r.row_count for r in ingest.refresh_tables(raw, out).collect()}
    assert first == second == {n: b(raw).count() for n, b in structured.BUILDERS.items()}


def _split_parquet(src, folder, parts):
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _ids(frame):
    return sorted(r.file_id for r in frame.select("file_id").collect())


def test_failed_task_leaves_its_rows_to_a_later_run(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store, whole = (_store(spark, sf_small, f"{scratch_dir}/{name}") for name in ("tasks", "whole"))

    def down(task):
        if task == "extract_incidents":
            raise ConnectionError("model endpoint unavailable")

    expected = ingest.run_ingest(whole, t.docs_chunks, t.file_hashes, t.staged_files, AS_OF)["doc_extract_raw"]
    incidents = expected.where("doc_type = 'INCIDENT'")
    first = {r.task_name: r for r in ingest.run_tasks(store, t.docs_chunks, t.file_hashes, t.staged_files, AS_OF, down).collect()}
    failed = first["extract_incidents"]
    assert (failed.state, failed.error_message, failed.rows_written) == ("FAILED", "model endpoint unavailable", None)
    added = spark.read.parquet(store.folder("doc_extract_raw"))
    assert _ids(added) == _ids(expected.where("doc_type <> 'INCIDENT'")) and incidents.count() > 0
    second = {r.task_name: r.rows_written for r in
              ingest.run_tasks(store, t.docs_chunks, t.file_hashes, t.staged_files, AS_OF).collect()}
    assert second == {"classify_docs": 0, "extract_inspections": 0, "extract_maintenance": 0,
                      "extract_incidents": incidents.count(), "extract_planograms": 0}
    history = store.read("task_runs")
    assert history.count() == t.task_runs.count() + 10 == history.select("run_id").distinct().count()


def test_failed_classification_skips_the_rest_and_failed_runs_are_recorded(spark, sf_small, scratch_dir):
    t = Tables(spark, sf_small)
    store = _store(spark, sf_small, f"{scratch_dir}/landing", seeded=False)

    def down(task):
        raise TimeoutError("no answer")

    runs = ingest.run_tasks(store, t.docs_chunks, t.file_hashes, t.staged_files, AS_OF, down).collect()
    assert [r.state for r in runs] == ["FAILED"] + ["SKIPPED"] * 4
    assert store.read("doc_classify_raw").count() == store.read("doc_extract_raw").count() == 0
    with pytest.raises(Exception):
        ingest.run_ingest(store, t.docs_chunks, t.file_hashes, t.staged_files.drop("content"), AS_OF)
    last = store.read("task_runs").orderBy(F.desc("run_id")).first()
    assert last.state == "FAILED" and "content" in last.error_message
