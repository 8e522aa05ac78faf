"""The file stage: listing, decoding, hashing and chunking staged documents.

Staged files are rows of ``(path, modification_time, length, content)`` -- the
shape of Spark's ``binaryFile`` source -- whether read from a folder of documents
(``read_stage``) or from a table that already holds them. A staged file's path is
``<file_id>_<file name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOWED_EXTENSIONS = ("pdf", "xlsx")
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200


def read_stage(spark: SparkSession, root: str, extensions: tuple[str, ...] = ALLOWED_EXTENSIONS,
               with_content: bool = False) -> DataFrame:
    """List document files under ``root`` recursively with the ``binaryFile`` source.

    The path is reduced to its file name (``<file_id>_<name>``). Without
    ``with_content`` only the listing columns are selected, so file bodies are never
    read.
    """
    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.{" + ",".join(extensions) + "}"))
    df = reader.load(root)
    cols = [F.substring_index("path", "/", -1).alias("path"), "modification_time", "length"]
    if with_content:
        cols.append("content")
    return df.select(*cols)


def file_id_of(path: Column) -> Column:
    """The path up to its first '_' (the whole path when it has none)."""
    return F.substring_index(path, "_", 1)


def file_name_of(path: Column) -> Column:
    """The rest of the path after its first '_'; NULL when it has none."""
    return F.when(F.instr(path, "_") > 0, F.regexp_extract(path, r"(?s)^[^_]*_(.*)$", 1))


def scan_library(staged: DataFrame, extensions: tuple[str, ...] = ALLOWED_EXTENSIONS) -> DataFrame:
    """Staged files of allowed types with the id and name carried in each path.

    Only listing columns are selected, so a Parquet or ``binaryFile`` scan never
    reads file content.
    """
    ext = F.lower(F.substring_index("path", ".", -1))
    allowed = F.lit(False)
    for e in extensions:
        allowed = allowed | F.lower(F.col("path")).endswith("." + e)
    return (staged.select("path", "length", "modification_time")
            .where(allowed)
            .select("path", file_id_of(F.col("path")).alias("file_id"),
                    file_name_of(F.col("path")).alias("file_name"),
                    F.when(F.instr("path", ".") > 0, ext).alias("extension"),
                    "length", "modification_time"))


def decode_text(content: Column) -> tuple[Column, Column]:
    """(text, error) of file bytes: UTF-8 text unchanged, or an error code.

    Empty content gives ``empty``; bytes that are not valid UTF-8 give
    ``not_utf8`` (no replacement characters are produced).
    """
    as_string = content.cast("string")
    valid = F.is_valid_utf8(as_string)
    empty = F.length(content) == 0
    text = F.when(content.isNull() | empty | ~valid, F.lit(None).cast("string")).otherwise(as_string)
    error = (F.when(content.isNull(), F.lit("missing"))
             .when(empty, F.lit("empty"))
             .when(~valid, F.lit("not_utf8")))
    return text, error


def attach_text(staged: DataFrame, work: DataFrame, max_broadcast_rows: int,
                path_col: str = "staged_file_path") -> DataFrame:
    """``work`` rows with the decoded text of the staged file at ``path_col``.

    A work list of at most ``max_broadcast_rows`` rows is broadcast into the staged
    scan, so file content is never shuffled; a larger one is joined by a shuffle. A
    missing staged file leaves ``text`` NULL.
    """
    files = staged.select(F.col("path").alias("__path"), "content")
    n = work.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(work) if n <= max_broadcast_rows else work
    text, _ = decode_text(F.col("content"))
    found = (files.join(side, files["__path"] == side[path_col], "inner")
             .select(*work.columns, text.alias("text")))
    missing = (work.join(files.select("__path"), work[path_col] == F.col("__path"), "left_anti")
               .select(*work.columns, F.lit(None).cast("string").alias("text")))
    return found.unionByName(missing)


def document_text(staged: DataFrame) -> DataFrame:
    """Every staged file decoded to text, undecodable ones as error rows."""
    text, error = decode_text(F.col("content"))
    return staged.select("path", text.alias("text"), error.alias("error"))


def file_manifest(staged: DataFrame) -> DataFrame:
    """SHA-256 of each staged file's bytes, keyed by document id.

    The document id is the path with its first '_' replaced by '-'.
    """
    return staged.select(
        "path",
        F.regexp_replace("path", r"^([^_]*)_", "$1-").alias("doc_id"),
        F.sha2(F.coalesce(F.col("content"), F.lit(b"").cast("binary")), 256).alias("content_hash"),
        "length")


def chunk_text(text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Array of (chunk_index, chunk) structs: overlapping windows of ``size`` code points.

    Starts are 0, size-overlap, ... up to the largest start not above
    max(n - overlap - 1, 0); NULL or empty text gives no chunks.
    """
    step = size - overlap
    n = F.length(text)
    starts = F.sequence(F.lit(0), F.greatest(n - (overlap + 1), F.lit(0)), F.lit(step))
    chunks = F.transform(starts, lambda s, i: F.struct(
        i.cast("int").alias("chunk_index"), F.substring(text, s + 1, size).alias("chunk")))
    return F.when(n > 0, chunks)


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per (path, chunk_index) of every decoded document."""
    return (docs.select("path", F.explode(chunk_text(F.col("text"), size, overlap)).alias("c"))
            .select("path", "c.chunk_index", "c.chunk"))


DOCUMENT_TEXT_SQL = """
SELECT path,
  CASE WHEN octet_length(content) > 0 THEN TRY(decode(content)) END AS text,
  CASE WHEN octet_length(content) = 0 THEN 'empty'
       WHEN TRY(decode(content)) IS NULL THEN 'not_utf8' END AS error
FROM staged_files
"""

CHUNK_DOCUMENTS_SQL = """
WITH t AS (
  SELECT path, CASE WHEN octet_length(content) > 0 THEN TRY(decode(content)) END AS text FROM staged_files)
SELECT path, CAST(s / 800 AS INTEGER) AS chunk_index, substring(text, s + 1, 1000) AS chunk
FROM t, range(0, greatest(length(text) - 201, 0) + 1, 800) r(s)
WHERE length(text) > 0
"""


def ingest_counts(staged: DataFrame, chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row: staged files, distinct chunked documents and manifest rows.

    Three global aggregates combined by a union and one more aggregate (each part is
    a single row), so no join is involved.
    """
    parts = [
        staged.agg(F.count(F.lit(1)).alias("staged_files")),
        chunks.agg(F.count_distinct(F.col("metadata.id")).alias("chunked_docs")),
        manifest.agg(F.count(F.lit(1)).alias("manifest_rows")),
    ]
    combined = parts[0].unionByName(parts[1], allowMissingColumns=True) \
        .unionByName(parts[2], allowMissingColumns=True)
    return combined.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ["staged_files", "chunked_docs", "manifest_rows"]])


INGEST_COUNTS_SQL = """
SELECT (SELECT count(*) FROM staged_files) AS staged_files,
       (SELECT count(DISTINCT metadata.id) FROM docs_chunks) AS chunked_docs,
       (SELECT count(*) FROM file_hashes) AS manifest_rows
"""

SCAN_LIBRARY_SQL = """
SELECT path, split_part(path, '_', 1) AS file_id,
       CASE WHEN strpos(path, '_') > 0 THEN substring(path, strpos(path, '_') + 1) END AS file_name,
       CASE WHEN strpos(path, '.') > 0 THEN lower(regexp_extract(path, '\\.([^.]*)$', 1)) END AS extension,
       length, modification_time
FROM staged_files WHERE lower(path) LIKE '%.pdf' OR lower(path) LIKE '%.xlsx'
"""

FILE_MANIFEST_SQL = """
SELECT path, regexp_replace(path, '^([^_]*)_', '\\1-') AS doc_id, sha256(content) AS content_hash, length
FROM staged_files
"""
