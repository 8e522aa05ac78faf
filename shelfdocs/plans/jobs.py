"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of ``<table>.parquet`` tables (the raw library tables
and the landing tables). Jobs that write (landing appends, derived tables, stream
checkpoints) write under a fresh folder beneath ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfdocs.functions.payload import DOC_TYPES
from shelfdocs.operators import catalog, classify, extract, metrics, models, permissions, search, structured
from shelfdocs.plans import briefing, findings_from_text, ingest, progress, reports, visits
from shelfdocs.session import fresh_work_dir, ship_package
from shelfdocs.sources import staged as staged_src
from shelfdocs.sources.tables import Tables, table_path
from shelfdocs.streaming import ingest_stream, live_add, refresh_stream, search_stream


def run_time() -> _dt.datetime:
    """One as-of time per run, stamped on every row the run writes."""
    return _dt.datetime.now().replace(microsecond=0)


def _structured(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return structured.structured_tables(Tables(spark, root).doc_extract_raw)


def _written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as a table under a fresh folder, and that table."""
    path = fresh_work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# -- structured tables -------------------------------------------------------------

def inspection_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return structured.inspection_findings(Tables(spark, root).doc_extract_raw)


def maintenance_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return structured.maintenance_orders(Tables(spark, root).doc_extract_raw)


def incident_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return structured.incident_reports(Tables(spark, root).doc_extract_raw)


def planogram_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return structured.planogram_findings(Tables(spark, root).doc_extract_raw)


# -- reports -----------------------------------------------------------------------

def critical_findings_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.critical_findings_by_store(_structured(spark, root)["inspection_findings"])


def maintenance_by_store_category_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.maintenance_by_store_category(_structured(spark, root)["maintenance_orders"])


def incident_types_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.incident_types(_structured(spark, root)["incident_reports"])


def planogram_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.planogram_compliance(_structured(spark, root)["planogram_findings"])


def critical_with_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = _structured(spark, root)
    return reports.critical_with_open_orders(t["inspection_findings"], t["maintenance_orders"])


def violations_with_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = _structured(spark, root)
    return reports.violations_with_open_orders(t["inspection_findings"], t["maintenance_orders"])


def store_risk_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = _structured(spark, root)
    return reports.store_risk_summary(t["inspection_findings"], t["incident_reports"])


def approx_store_risk_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = _structured(spark, root)
    return reports.approx_store_risk_summary(t["inspection_findings"], t["incident_reports"])


def inspection_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.inspection_listing(_structured(spark, root)["inspection_findings"])


def maintenance_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.maintenance_listing(_structured(spark, root)["maintenance_orders"])


def incident_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.incident_listing(_structured(spark, root)["incident_reports"])


def non_compliant_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.non_compliant_listing(_structured(spark, root)["planogram_findings"])


def related_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    t = _structured(spark, root)
    return metrics.related_metrics(t["inspection_findings"], t["maintenance_orders"],
                                   t["incident_reports"], t["planogram_findings"])


def cross_table_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per store: inspections with Critical findings, open refrigeration orders, planogram violations."""
    return metrics.cross_table_metrics(_structured(spark, root), [
        metrics.TableMeasure("inspection_findings", "number of inspections", {"level": "Critical"}),
        metrics.TableMeasure("maintenance_orders", "backlog", {"trade": "Refrigeration"}),
        metrics.TableMeasure("planogram_findings", "violations")])


def metric_query_job(spark: SparkSession, root: str) -> DataFrame:
    """High-priority work orders and open work orders by store and category."""
    orders = _structured(spark, root)["maintenance_orders"]
    return metrics.metric_query(orders, "maintenance_orders", ["store", "category"],
                                ["ORDER_COUNT", "OPEN_ORDER_COUNT"], {"priority": "HIGH"})


def doc_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.doc_type_counts(t.doc_classify_raw, t.doc_extract_raw)


def duplicate_landing_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.duplicate_landing_rows(t.doc_classify_raw, t.doc_extract_raw)


def recent_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_runs(Tables(spark, root).task_runs)


def extraction_score_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.extraction_score_summary(Tables(spark, root).doc_extract_raw)


def quarantine_bad_extractions_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the landing rows that fail validation to a quarantine table and return it."""
    return _written(spark, reports.quarantine_bad_extractions(Tables(spark, root).doc_extract_raw), "quarantine")


# -- stage, manifest and catalog ---------------------------------------------------

def scan_library_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_src.scan_library(Tables(spark, root).staged_files)


def document_text_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_src.document_text(Tables(spark, root).staged_files)


def chunk_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_src.chunk_documents(staged_src.document_text(Tables(spark, root).staged_files))


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_src.file_manifest(Tables(spark, root).staged_files)


def ingest_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staged_src.ingest_counts(t.staged_files, t.docs_chunks, t.file_hashes)


def document_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.document_catalog(t.docs_chunks, t.file_hashes)


def pending_classification_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.pending_classification(catalog.document_catalog(t.docs_chunks, t.file_hashes),
                                          t.doc_classify_raw)


def pending_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.pending_extraction(t.doc_classify_raw, t.doc_extract_raw)


# -- classification and extraction -------------------------------------------------

def classify_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_documents(Tables(spark, root).staged_files)


def classification_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return classify.classification_audit(t.doc_classify_raw, t.staged_files)


def extract_inspections_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_inspections(Tables(spark, root).staged_files)


def extract_maintenance_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_maintenance(Tables(spark, root).staged_files)


def extract_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_incidents(Tables(spark, root).staged_files)


def extract_planograms_job(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_planograms(Tables(spark, root).staged_files)


def extraction_landing_job(spark: SparkSession, root: str) -> DataFrame:
    landing = extract.extraction_landing(Tables(spark, root).staged_files, run_time())
    return landing.drop("scores")


def critical_findings_from_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by Critical and Major findings, read straight from staged files."""
    return findings_from_text.critical_findings_from_text(Tables(spark, root).staged_files)


# -- ingest and refresh --------------------------------------------------------------

def landing_store(spark: SparkSession, root: str, purpose: str, seeded: bool = True) -> ingest.LandingStore:
    """A landing store seeded with the landing tables in ``root``, appending under a
    fresh folder beneath ``spark.checkpoint.dir``."""
    seeds = {name: [table_path(root, name)] for name in
             ("doc_classify_raw", "doc_extract_raw", "task_runs")} if seeded else {}
    return ingest.LandingStore(spark, fresh_work_dir(spark, purpose), seeds)


def incremental_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run; returns the classification rows it appended."""
    t = Tables(spark, root)
    store = landing_store(spark, root, "ingest")
    out = ingest.run_ingest(store, t.docs_chunks, t.file_hashes, t.staged_files, run_time())
    return out["doc_classify_raw"]


def extract_pending_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The extraction tasks alone; returns the extraction rows they appended."""
    t = Tables(spark, root)
    store = landing_store(spark, root, "extract")
    out = ingest.run_ingest(store, t.docs_chunks, t.file_hashes, t.staged_files, run_time(),
                            classify=False)
    return out["doc_extract_raw"].drop("scores")


def refresh_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.refresh_tables(Tables(spark, root).doc_extract_raw,
                                 fresh_work_dir(spark, "structured"))


def rebuild_derived_job(spark: SparkSession, root: str) -> DataFrame:
    """Reclassify and re-extract everything into empty landing tables, then rebuild
    the structured tables from them, all in a fresh location."""
    t = Tables(spark, root)
    store = landing_store(spark, root, "rebuild", seeded=False)
    ingest.run_ingest(store, t.docs_chunks, t.file_hashes, t.staged_files, run_time())
    return ingest.refresh_tables(store.read("doc_extract_raw"), f"{store.append_root}/structured")


# -- permissions ---------------------------------------------------------------------

def library_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per (document, library path): the chunk table reduced once and written,
    so that a permission query scans the chunks once."""
    return _written(spark, permissions.library_documents(Tables(spark, root).docs_chunks), "documents")


def effective_groups_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return permissions.effective_groups(t.docs_chunks, t.folder_grants, library_documents(spark, root))


def group_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return permissions.group_permissions(t.docs_chunks, t.folder_grants, t.group_members,
                                         library_documents(spark, root))


def document_readers_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the reader table that chunk search uses and return it."""
    t = Tables(spark, root)
    readers = permissions.document_readers(t.docs_chunks, t.folder_grants, t.group_members, t.direct_grants,
                                           library_documents(spark, root))
    return _written(spark, readers, "document-readers")


def permission_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return permissions.permission_audit(t.docs_chunks, t.folder_grants, t.group_members,
                                        library_documents(spark, root))


def user_access_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return permissions.user_access_summary(document_readers_job(spark, root))


def documents_without_readers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return permissions.documents_without_readers(t.docs_chunks, t.folder_grants, t.group_members,
                                                 t.direct_grants, library_documents(spark, root))


def chunk_search_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the chunks with their readers as a table and return it."""
    corpus = permissions.chunk_search_corpus(Tables(spark, root).docs_chunks, document_readers_job(spark, root))
    return _written(spark, corpus, "chunk-corpus")


# -- search --------------------------------------------------------------------------

def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return search.search_corpus(*_structured(spark, root).values())


def findings_index(spark: SparkSession, root: str, trigrams: str = "all") -> search.SearchIndex:
    """A new index of the findings as the tables stand."""
    path = fresh_work_dir(spark, "findings-index")
    search.write_index(_corpus(spark, root), path, trigrams=trigrams)
    return search.read_index(spark, path)


def search_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root)


def search_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the findings index afresh; return its term statistics."""
    path = fresh_work_dir(spark, "findings-index")
    search.write_index(_corpus(spark, root), path)
    return search.read_index(spark, path).terms.select("term", "doc_freq", "total_tf")


def keyword_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_search(findings_index(spark, root), Tables(spark, root).search_requests)


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.vector_search(findings_index(spark, root), Tables(spark, root).search_requests)


def approx_vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.approx_vector_search(findings_index(spark, root, trigrams="sketch"),
                                       Tables(spark, root).search_requests)


def hybrid_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.hybrid_search(findings_index(spark, root), Tables(spark, root).search_requests)


def filtered_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.filtered_search(findings_index(spark, root), Tables(spark, root).search_requests)


def chunk_index(spark: SparkSession, root: str) -> search.SearchIndex:
    """A new index of the raw chunks as the table stands."""
    path = fresh_work_dir(spark, "chunk-index")
    search.write_chunk_index(Tables(spark, root).docs_chunks, path)
    return search.read_index(spark, path)


def library_access(spark: SparkSession, root: str) -> permissions.Access:
    t = Tables(spark, root)
    return permissions.library_access(t.docs_chunks, t.folder_grants, t.group_members, t.direct_grants,
                                      library_documents(spark, root))


def acl_chunk_search_job(spark: SparkSession, root: str) -> DataFrame:
    return search.acl_chunk_search(chunk_index(spark, root), library_access(spark, root),
                                   Tables(spark, root).search_requests)


REFRESH_SPLIT = _dt.datetime(2026, 7, 1)


def refresh_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Index the landing rows extracted before the split time, then refresh the index
    with the rest; returns the refreshed term statistics."""
    raw = Tables(spark, root).doc_extract_raw

    def corpus_of(rows: DataFrame) -> DataFrame:
        return search.search_corpus(*structured.structured_tables(rows).values(), with_month=True)

    path = fresh_work_dir(spark, "findings-index")
    search.write_index(corpus_of(raw.where(F.col("extract_ts") < F.lit(REFRESH_SPLIT))), path)
    search.refresh_index(corpus_of(raw), path)
    return search.read_index(spark, path).terms


def store_briefing_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return briefing.store_briefing(_structured(spark, root), chunk_index(spark, root),
                                   library_access(spark, root), t.search_requests)


# -- streaming -----------------------------------------------------------------------

def stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The ingest stream over the staged-files table as its stage; returns the
    classification rows appended once every staged file was consumed."""
    t = Tables(spark, root)
    store = landing_store(spark, root, "stream-ingest")
    return ingest_stream.stream_ingest(store, root, f"{store.append_root}/stream", t.docs_chunks, t.file_hashes,
                                       path_glob="staged_files.parquet")


def live_add_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop the staged-files table into the library; returns the structured rows per new document."""
    t = Tables(spark, root)
    store = landing_store(spark, root, "live-add")
    return live_add.live_add(store, root, f"{store.append_root}/stream", t.docs_chunks, t.file_hashes,
                             path_glob="staged_files.parquet")


def stream_refresh_tables_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "stream-structured")
    return refresh_stream.stream_refresh_tables(spark, root, out, path_glob="doc_extract_raw.parquet")


def stream_search_requests_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "stream-search")
    return search_stream.stream_search_requests(spark, findings_index(spark, root), root, out,
                                                path_glob="search_requests.parquet")


# -- models --------------------------------------------------------------------------

def classify_with_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on stored labels, then type every document still awaiting classification."""
    t = Tables(spark, root)
    labelled = t.doc_classify_raw.select("staged_file_path", "doc_type")
    training = staged_src.attach_text(t.staged_files, labelled, ingest.MAX_BROADCAST_DOCS) \
        .where(F.col("text").isNotNull())
    model = classify.train_classifier(training)
    pending = catalog.latest_copy(catalog.pending_classification(
        catalog.document_catalog(t.docs_chunks, t.file_hashes), t.doc_classify_raw))
    docs = staged_src.attach_text(t.staged_files, pending.select("file_id", "staged_file_path"),
                                  ingest.MAX_BROADCAST_DOCS)
    return classify.classify_with_model(docs, model, keep=["file_id"])


def extract_with_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Run a model that reads lines over every classified document of a known type."""
    t = Tables(spark, root)
    typed = catalog.latest_copy(t.doc_classify_raw.where(F.col("doc_type").isin(*DOC_TYPES))
                                .select("file_id", "file_name", "staged_file_path", "doc_type").distinct())
    docs = staged_src.attach_text(t.staged_files, typed, ingest.MAX_BROADCAST_DOCS) \
        .withColumnRenamed("staged_file_path", "relative_path")
    ship_package(spark)
    return models.extract_with_model(docs, lambda: models.read_lines, run_time(), "lines-1")


# -- further reports -----------------------------------------------------------------

def maintenance_cost_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.maintenance_cost_by_store(_structured(spark, root)["maintenance_orders"])


def task_health_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_health_summary(Tables(spark, root).task_runs)


def document_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return progress.document_progress(t.docs_chunks, t.file_hashes, t.doc_classify_raw, t.doc_extract_raw)


def extraction_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored extractions against what the rules read from the staged files today."""
    t = Tables(spark, root)
    return progress.extraction_accuracy(t.doc_extract_raw, extract.extraction_landing(t.staged_files, run_time()))


def inspection_follow_up_job(spark: SparkSession, root: str) -> DataFrame:
    return visits.inspection_follow_up(Tables(spark, root).doc_extract_raw)
