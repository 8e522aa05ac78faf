"""Batch ingest: classify new documents, extract typed ones, refresh derived tables.

Landing tables are insert-only. A ``LandingStore`` reads each landing table as its
seed copies plus a folder this package appends to, so earlier runs' rows (the
seed) and this deployment's rows are one table. Work is found with anti-joins
against what is stored, so a rerun over unchanged input appends nothing, and a
crash between the classification and extraction appends heals on the next run
(extraction reads the stored classification rows).
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdocs.operators import catalog as cat
from shelfdocs.operators import structured
from shelfdocs.operators.structured import STRUCTURED_CTES
from shelfdocs.operators.classify import UNKNOWN, classify_text
from shelfdocs.operators.months import (LANDED, Digests, changed_months, in_months, landed_month, month_digests,
                                        remember, remembered, replace_months)
from shelfdocs.operators.extract import LANDING_COLUMNS, RULES_MODEL_VERSION, payload_json, scores_json
from shelfdocs.sources.staged import attach_text
from shelfdocs.sources.tables import SCHEMAS, read_if_present

# Work lists up to this many documents are broadcast into the staged-file scan, so
# file content is never shuffled; larger backfills fall back to a shuffle join.
MAX_BROADCAST_DOCS = 500_000

# What tells landed extraction rows apart, short of their payload.
LANDING_IDENTITY = ["file_id", "file_name", "relative_path", "doc_type", "model_version", "extract_ts"]

# The extraction tasks of a scheduled run and the document type each one serves.
EXTRACT_TASKS = {"extract_inspections": "INSPECTION", "extract_maintenance": "MAINTENANCE",
                 "extract_incidents": "INCIDENT", "extract_planograms": "PLANOGRAM"}


class LandingStore:
    """Landing and run-history tables: seed locations plus one appendable folder each."""

    PARTITIONED = {"doc_classify_raw": "doc_type", "doc_extract_raw": "doc_type"}

    def __init__(self, spark: SparkSession, append_root: str, seeds: dict[str, list[str]] | None = None):
        self.spark = spark
        self.append_root = append_root.rstrip("/")
        self.seeds = seeds or {}

    def folder(self, name: str) -> str:
        return f"{self.append_root}/{name}"

    def read(self, name: str) -> DataFrame:
        parts = [self.spark.read.schema(SCHEMAS[name]).parquet(p) for p in self.seeds.get(name, [])]
        appended = read_if_present(self.spark, self.folder(name), SCHEMAS[name])
        columns = self.spark.createDataFrame([], SCHEMAS[name]).columns
        parts.append(appended.select(*columns))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, rows: DataFrame) -> None:
        columns = [f.name for f in self.spark.createDataFrame([], SCHEMAS[name]).schema]
        writer = rows.select(*columns).write.mode("append")
        if name in self.PARTITIONED:
            writer = writer.partitionBy(self.PARTITIONED[name])
        writer.parquet(self.folder(name))


def plan_run(chunks: DataFrame, manifest: DataFrame, staged: DataFrame, classified: DataFrame,
             extracted: DataFrame, as_of: _dt.datetime, classify: bool = True,
             model_version: str = RULES_MODEL_VERSION, arrived_only: bool = False) -> DataFrame:
    """Everything one run appends, as one DataFrame with a ``role`` per row.

    With ``arrived_only``, documents whose staged file is not in ``staged`` stay pending.

    Rows with ``new_class`` are classification rows; rows with ``extract`` are
    extraction rows. Each document is decoded and classified once.
    """
    extracted_ids = extracted.select("file_id").where(F.col("file_id").isNotNull()).distinct()
    parts = []
    if classify:
        catalog = cat.document_catalog(chunks, manifest)
        new = cat.latest_copy(cat.pending_classification(catalog, classified))
        parts.append(new.select("file_id", "file_name", "staged_file_path",
                                F.lit(None).cast("string").alias("stored_type"),
                                F.lit(True).alias("new_class")))
    pending = cat.latest_copy(cat.pending_extraction(classified, extracted))
    parts.append(pending.select("file_id", "file_name", "staged_file_path",
                                F.col("doc_type").alias("stored_type"), F.lit(False).alias("new_class")))
    work = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if arrived_only:
        work = work.join(staged.select(F.col("path").alias("staged_file_path")), "staged_file_path", "left_semi")
    docs = attach_text(staged, work, MAX_BROADCAST_DOCS)
    label, rule_type = classify_text(F.col("text"))
    typed = docs.select("*", label.alias("classify_label"), rule_type.alias("rule_type"))
    typed = typed.withColumn("doc_type", F.when(F.col("new_class"), F.col("rule_type"))
                             .otherwise(F.col("stored_type")))
    flagged = typed.join(extracted_ids.withColumn("__has_ext", F.lit(True)), "file_id", "left")
    needs = (F.col("doc_type") != UNKNOWN) & F.col("__has_ext").isNull()
    has_text = F.col("text").isNotNull()
    with_payload = flagged.select(
        "file_id", "file_name", "staged_file_path", "doc_type", "classify_label", "new_class",
        needs.alias("extract"),
        F.when(needs & has_text, payload_json(F.col("doc_type"), F.col("text"))).alias("extracted"),
        F.when(needs & ~has_text, F.lit("no_text")).alias("extract_error"))
    return with_payload.select(
        "file_id", "file_name", "staged_file_path", "doc_type", "classify_label", "new_class",
        "extract", "extracted", scores_json(F.col("doc_type"), F.col("extracted")).alias("scores"),
        "extract_error", F.lit(model_version).alias("model_version"),
        F.lit(as_of).cast("timestamp_ntz").alias("run_ts"))


def _write_plan(store: LandingStore, planned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute a run's plan once; its classification rows and its extraction rows."""
    run_dir = f"{store.append_root}/_runs/{uuid.uuid4().hex[:16]}"
    planned.write.parquet(run_dir)
    result = store.spark.read.parquet(run_dir)
    new_class = result.where("new_class").select(
        "file_id", "file_name", "staged_file_path", "doc_type", "classify_label",
        F.col("run_ts").alias("classify_ts"))
    new_ext = result.where("extract").select(
        "file_id", "file_name", F.col("staged_file_path").alias("relative_path"), "doc_type",
        "extracted", "scores", "extract_error", "model_version", F.col("run_ts").alias("extract_ts"))
    return new_class, new_ext.select(*LANDING_COLUMNS)


def _succeeded(task: str, rows: int) -> tuple:
    return task, "SUCCEEDED", None, None, rows


def _failed(task: str, error: Exception) -> tuple:
    return task, "FAILED", type(error).__name__, str(error), None


def _record(store: LandingStore, as_of: _dt.datetime, outcomes: list[tuple]) -> DataFrame:
    """Append one run-history row per (task, state, error code, error message, rows written)."""
    first_id = time.time_ns() // 1000
    now = _dt.datetime.now()
    rows = store.spark.createDataFrame(
        [(first_id + i, task, as_of, None if state == "SKIPPED" else now, state, code, message, written)
         for i, (task, state, code, message, written) in enumerate(outcomes)], SCHEMAS["task_runs"])
    store.append("task_runs", rows)
    return rows


def run_ingest(store: LandingStore, chunks: DataFrame, manifest: DataFrame, staged: DataFrame,
               as_of: _dt.datetime | None = None, classify: bool = True,
               model_version: str = RULES_MODEL_VERSION, arrived_only: bool = False) -> dict[str, DataFrame]:
    """One run: append classification rows, then extraction rows, then the run history.
    Returns the appended rows of each landing table. A run that fails is recorded with its
    error, which is then raised."""
    as_of = as_of or _dt.datetime.now().replace(microsecond=0)
    task = "classify_docs" if classify else "extract_docs"
    outcomes = []
    try:
        new_class, new_ext = _write_plan(store, plan_run(
            chunks, manifest, staged, store.read("doc_classify_raw"), store.read("doc_extract_raw"), as_of,
            classify, model_version, arrived_only))
        if classify:
            store.append("doc_classify_raw", new_class)
            outcomes.append(_succeeded(task, new_class.count()))
            task = "extract_docs"
        store.append("doc_extract_raw", new_ext)
        outcomes.append(_succeeded(task, new_ext.count()))
    except Exception as error:
        _record(store, as_of, [*outcomes, _failed(task, error)])
        raise
    _record(store, as_of, outcomes)
    return {"doc_classify_raw": new_class, "doc_extract_raw": new_ext}


def run_tasks(store: LandingStore, chunks: DataFrame, manifest: DataFrame, staged: DataFrame,
              as_of: _dt.datetime | None = None, before_task: Callable[[str], None] | None = None,
              model_version: str = RULES_MODEL_VERSION) -> DataFrame:
    """One scheduled run as a tree of tasks: classification, then one extraction per type.

    ``before_task`` is called with each task's name and may raise, for example when a model
    cannot be reached. A task that fails writes nothing to the landing tables and is recorded
    with its error; the other extractions go on, and a later run picks up what is missing.
    When classification fails, the extractions are skipped. Returns the run-history rows.
    """
    as_of = as_of or _dt.datetime.now().replace(microsecond=0)
    check = before_task or (lambda task: None)
    try:
        check("classify_docs")
        new_class, new_ext = _write_plan(store, plan_run(
            chunks, manifest, staged, store.read("doc_classify_raw"), store.read("doc_extract_raw"), as_of,
            model_version=model_version))
        classified = new_class.count()
        store.append("doc_classify_raw", new_class)
    except Exception as error:
        return _record(store, as_of, [_failed("classify_docs", error),
                                      *[(task, "SKIPPED", None, None, None) for task in EXTRACT_TASKS]])
    outcomes = [_succeeded("classify_docs", classified)]
    for task, doc_type in EXTRACT_TASKS.items():
        try:
            check(task)
            rows = new_ext.where(F.col("doc_type") == doc_type)
            written = rows.count()
            store.append("doc_extract_raw", rows)
            outcomes.append(_succeeded(task, written))
        except Exception as error:
            outcomes.append(_failed(task, error))
    return _record(store, as_of, outcomes)


def refresh_tables(raw: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the four structured tables from a landing table, replacing earlier copies.

    Each table is written sorted by store within its files, so store filters skip
    row groups through Parquet statistics. Returns (table_name, row_count), counted
    from the written tables.
    """
    spark = raw.sparkSession
    out_dir = out_dir.rstrip("/")
    counts = None
    for name, build in structured.BUILDERS.items():
        build(raw).sortWithinPartitions("store_number").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        part = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def landing_digests(raw: DataFrame) -> Digests:
    """What has landed, month by month; reads the rows' names and times but no payload.

    A landed row is never changed in place: a new reading of a document has a new time.
    """
    return month_digests(raw.withColumn(LANDED, landed_month(F.col("extract_ts"))), LANDING_IDENTITY)


def refresh_changed_tables(raw: DataFrame, out_dir: str, digests: Digests | None = None) -> list[int]:
    """Bring the four structured tables up to date and return the months that were renewed.

    The tables under ``out_dir`` are partitioned by the month their landing rows landed in.
    Only months whose landing rows differ from those of the last refresh are computed, from
    the landing rows of those months alone; so a pass costs what has changed, and rows taken
    out of the landing table leave the tables too. The tables always equal a full rebuild.
    """
    spark, out_dir = raw.sparkSession, out_dir.rstrip("/")
    digests = landing_digests(raw) if digests is None else digests
    months = changed_months(digests, remembered(spark, f"{out_dir}/refreshed_months"))
    if months:
        rows = in_months(raw, months, "extract_ts")
        for name, build in structured.BUILDERS.items():
            replace_months(build(rows).withColumn(LANDED, landed_month(F.col("extract_ts"))), f"{out_dir}/{name}", months)
        remember(spark, digests, f"{out_dir}/refreshed_months")
    return months


# DuckDB statement of the row counts refresh_tables writes.
REFRESH_TABLES_SQL = STRUCTURED_CTES + """
SELECT 'inspection_findings' AS table_name, count(*) AS row_count FROM inspection_findings
UNION ALL SELECT 'maintenance_orders', count(*) FROM maintenance_orders
UNION ALL SELECT 'incident_reports', count(*) FROM incident_reports
UNION ALL SELECT 'planogram_findings', count(*) FROM planogram_findings
"""
