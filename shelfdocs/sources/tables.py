"""Declared schemas of the library's tables and a reader for them.

Reading with a declared schema avoids schema inference and lets Catalyst prune
columns at the Parquet scan (``content`` is only read by jobs that decode files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "staged_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "docs_chunks": ("metadata struct<id: string, fullName: string, lastModified: timestamp_ntz>, "
                    "chunk_index int, chunk string, loaded_ts timestamp_ntz"),
    "file_hashes": "doc_id string, content_hash string, hashed_ts timestamp_ntz",
    "doc_classify_raw": ("file_id string, file_name string, staged_file_path string, doc_type string, "
                         "classify_label string, classify_ts timestamp_ntz"),
    "doc_extract_raw": ("file_id string, file_name string, relative_path string, doc_type string, "
                        "extracted string, scores string, extract_error string, model_version string, "
                        "extract_ts timestamp_ntz"),
    "folder_grants": "folder_path string, group_name string, role string, granted_ts timestamp_ntz",
    "group_members": "group_name string, login_name string, email string, display_name string",
    "direct_grants": "file_id string, email string, role string, granted_ts timestamp_ntz",
    "search_requests": ("request_id bigint, query_text string, max_results int, user_email string, "
                        "filter_store string, filter_doc_type string, requested_ts timestamp_ntz"),
    "task_runs": ("run_id bigint, task_name string, scheduled_time timestamp_ntz, "
                  "completed_time timestamp_ntz, state string, error_code string, "
                  "error_message string, rows_written bigint"),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the library's tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that may not have been written yet: empty when its path is missing.
    Any other failure to open it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor for the tables of one library folder: ``Tables(spark, root).staged_files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
