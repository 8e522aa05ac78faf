"""Document permissions as data: governing folders, groups, reader lists.

A folder listed in the grants table has its own grants and does not inherit;
any other folder inherits from its nearest listed ancestor. Governing folders are
resolved per distinct folder (a small set), then joined back to documents, so the
per-document work is one equi-join against a small, broadcastable table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.text import strip_ws
from shelfdocs.operators.skew import broadcast_if_small

# Folder-level tables (folders x groups, group members) are broadcast when at most
# this many rows; beyond it the joins shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def normalize_email(email: Column) -> Column:
    """Trimmed, lower-cased email; NULL when empty."""
    e = F.lower(strip_ws(email))
    return F.when(e != "", e)


def library_documents(chunks: DataFrame) -> DataFrame:
    """Distinct (file_id, full_name, folder) of the connector's chunks."""
    docs = (chunks.select(F.col("metadata.id").alias("file_id"), F.col("metadata.fullName").alias("full_name"))
            .where(F.col("file_id").isNotNull()).distinct())
    folder = F.when(F.instr("full_name", "/") > 0, F.regexp_extract("full_name", r"(?s)^(.*)/[^/]*$", 1))
    return docs.withColumn("folder", folder)


def normalized_grants(grants: DataFrame) -> DataFrame:
    """Grants with one trailing '/' removed from each folder path."""
    return grants.select(F.regexp_replace("folder_path", "/$", "").alias("folder_path"),
                         "group_name", "role")


def ancestors(folder: Column) -> Column:
    """The folder and each of its ancestors at '/' boundaries, as (depth, path) structs."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("path")))


def governing_folders(folders: DataFrame, grants: DataFrame) -> DataFrame:
    """(folder, governing_folder): the longest granted path equal to the folder or an
    ancestor of it; folders with none are absent."""
    granted = broadcast_if_small(normalized_grants(grants).select("folder_path").distinct(),
                                 MAX_BROADCAST_ROWS)
    anc = (folders.select("folder", F.explode(ancestors(F.col("folder"))).alias("a"))
           .select("folder", F.col("a.depth").alias("depth"), F.col("a.path").alias("folder_path")))
    matched = anc.join(granted, "folder_path", "inner")
    return matched.groupBy("folder").agg(F.max_by("folder_path", "depth").alias("governing_folder"))


def _folder_groups(docs: DataFrame, grants: DataFrame) -> DataFrame:
    """(folder, governing_folder, group_name) for every distinct document folder."""
    folders = docs.select("folder").where(F.col("folder").isNotNull()).distinct()
    gov = governing_folders(folders, grants)
    groups = (normalized_grants(grants).where(F.col("group_name").isNotNull())
              .select(F.col("folder_path").alias("governing_folder"), "group_name").distinct())
    return gov.join(groups, "governing_folder", "inner")


def effective_groups(chunks: DataFrame, grants: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """(file_id, group_name, governing_folder) for every document.

    ``docs`` may be given as an already materialised ``library_documents`` table, so
    the (large) chunk table is scanned once for several permission queries."""
    docs = docs if docs is not None else library_documents(chunks)
    fg = broadcast_if_small(_folder_groups(docs, grants), MAX_BROADCAST_ROWS)
    return docs.join(fg, "folder", "inner").select("file_id", "group_name", "governing_folder").distinct()


def _members(members: DataFrame) -> DataFrame:
    return (members.select("group_name", normalize_email(F.col("email")).alias("email"))
            .where(F.col("email").isNotNull() & F.col("group_name").isNotNull()).distinct())


def group_permissions(chunks: DataFrame, grants: DataFrame, members: DataFrame,
                      docs: DataFrame | None = None) -> DataFrame:
    """(file_id, email) of every group member who may read each document."""
    groups = effective_groups(chunks, grants, docs).select("file_id", "group_name")
    people = broadcast_if_small(_members(members), MAX_BROADCAST_ROWS)
    return groups.join(people, "group_name", "inner").select("file_id", "email").distinct()


def _folder_readers(docs: DataFrame, grants: DataFrame, members: DataFrame) -> DataFrame:
    """(folder, emails): the people whom a folder's governing groups let in, one row per folder."""
    people = broadcast_if_small(_members(members), MAX_BROADCAST_ROWS)
    return (_folder_groups(docs, grants).join(people, "group_name", "inner")
            .groupBy("folder").agg(F.collect_set("email").alias("emails")))


class Access(NamedTuple):
    """Who may read what, by folder: far smaller than a list of readers per document."""

    documents: DataFrame
    """(file_id, folder) of every document."""
    folders: DataFrame
    """(folder, email) of everyone whom a folder's governing groups let in."""
    direct: DataFrame
    """(file_id, email) of users granted on single documents."""


def library_access(chunks: DataFrame, grants: DataFrame, members: DataFrame, direct: DataFrame,
                   docs: DataFrame | None = None) -> Access:
    """The access that ``document_readers`` lists document by document."""
    docs = docs if docs is not None else library_documents(chunks)
    people = broadcast_if_small(_members(members), MAX_BROADCAST_ROWS)
    return Access(docs.select("file_id", "folder").distinct(),
                  _folder_groups(docs, grants).join(people, "group_name").select("folder", "email").distinct(),
                  direct.select("file_id", normalize_email(F.col("email")).alias("email")).where("email is not null").distinct())


def _reader_lists(chunks: DataFrame, grants: DataFrame, members: DataFrame, direct: DataFrame,
                  docs: DataFrame | None = None) -> DataFrame:
    """(file_id, user_emails, full_name) per document.

    Group members are resolved once per folder, so a group of all staff adds one list
    per document and not one row per document and member. Direct grants on ids that
    are not documents drop out because their group has no document row.
    """
    docs = docs if docs is not None else library_documents(chunks)
    via_groups = docs.join(_folder_readers(docs, grants, members), "folder", "left").select(
        "file_id", "emails", "full_name", F.lit(True).alias("is_doc"))
    via_direct = (direct.select("file_id", normalize_email(F.col("email")).alias("email"))
                  .where(F.col("email").isNotNull())
                  .select("file_id", F.array("email").alias("emails"),
                          F.lit(None).cast("string").alias("full_name"), F.lit(False).alias("is_doc")))
    grouped = (via_groups.unionByName(via_direct)
               .groupBy("file_id")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("emails")))).alias("user_emails"),
                    F.min("full_name").alias("full_name"),
                    F.max("is_doc").alias("is_doc")))
    return grouped.where("is_doc").drop("is_doc")


def document_readers(chunks: DataFrame, grants: DataFrame, members: DataFrame, direct: DataFrame,
                     docs: DataFrame | None = None) -> DataFrame:
    """One sorted, duplicate-free reader list per document (empty when nobody may read it)."""
    return _reader_lists(chunks, grants, members, direct, docs).select("file_id", "user_emails")


def documents_without_readers(chunks: DataFrame, grants: DataFrame, members: DataFrame,
                              direct: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    lists = _reader_lists(chunks, grants, members, direct, docs)
    return lists.where(F.size("user_emails") == 0).select("file_id", "full_name")


def user_access_summary(readers: DataFrame) -> DataFrame:
    """Documents each person can read (partially aggregated per email)."""
    return (readers.select(F.explode("user_emails").alias("email"))
            .groupBy("email").agg(F.count(F.lit(1)).alias("readable_docs")))


def permission_audit(chunks: DataFrame, grants: DataFrame, members: DataFrame,
                     docs: DataFrame | None = None) -> DataFrame:
    """Per folder: own grants or inherited, governing groups, people and documents covered."""
    docs = docs if docs is not None else library_documents(chunks)
    norm = normalized_grants(grants)
    granted = norm.select("folder_path").distinct()
    doc_counts = (docs.where(F.col("folder").isNotNull()).groupBy("folder")
                  .agg(F.count_distinct("file_id").alias("document_count")))
    folders = (granted.select(F.col("folder_path").alias("folder"))
               .unionByName(doc_counts.select("folder")).distinct())
    gov = governing_folders(folders, grants)
    groups = norm.where(F.col("group_name").isNotNull()).select(
        F.col("folder_path").alias("governing_folder"), "group_name").distinct()
    people = _members(members)
    per_gov = (groups.join(people, "group_name", "left")
               .groupBy("governing_folder")
               .agg(F.array_sort(F.collect_set("group_name")).alias("group_names"),
                    F.count_distinct("email").alias("member_count")))
    out = (folders.join(gov, "folder", "left")
           .join(per_gov, "governing_folder", "left")
           .join(doc_counts, "folder", "left")
           .join(granted.select(F.col("folder_path").alias("folder"), F.lit(True).alias("own")), "folder", "left"))
    return out.select(
        F.col("folder").alias("folder_path"),
        F.coalesce("own", F.lit(False)).alias("has_own_grants"),
        "governing_folder",
        F.coalesce("group_names", F.array().cast("array<string>")).alias("group_names"),
        F.coalesce("member_count", F.lit(0)).cast("bigint").alias("member_count"),
        F.coalesce("document_count", F.lit(0)).cast("bigint").alias("document_count"))


def chunk_search_corpus(chunks: DataFrame, readers: DataFrame) -> DataFrame:
    """Distinct chunks with their document's path and reader emails."""
    distinct_chunks = chunks.select(F.col("metadata.id").alias("file_id"), "chunk_index",
                                    F.col("metadata.fullName").alias("full_name"), "chunk").distinct()
    return distinct_chunks.join(readers, "file_id", "left").select(
        "file_id", "chunk_index", "full_name", "chunk",
        F.coalesce("user_emails", F.array().cast("array<string>")).alias("user_emails"))


# DuckDB statements over views of the raw tables.
_DOCS_SQL = """
docs AS (
  SELECT DISTINCT metadata.id AS file_id, metadata.fullName AS full_name,
         CASE WHEN strpos(metadata.fullName, '/') > 0 THEN regexp_extract(metadata.fullName, '^(.*)/[^/]*$', 1) END AS folder
  FROM docs_chunks WHERE metadata.id IS NOT NULL),
grants AS (
  SELECT regexp_replace(folder_path, '/$', '') AS folder_path, group_name FROM folder_grants),
gov AS (
  SELECT d.folder, max_by(g.folder_path, length(g.folder_path)) AS governing_folder
  FROM (SELECT DISTINCT folder FROM docs WHERE folder IS NOT NULL) d
  JOIN (SELECT DISTINCT folder_path FROM grants) g
    ON d.folder = g.folder_path OR starts_with(d.folder, g.folder_path || '/')
  GROUP BY d.folder),
eff AS (
  SELECT DISTINCT docs.file_id, grants.group_name, gov.governing_folder
  FROM docs JOIN gov ON docs.folder = gov.folder
  JOIN grants ON grants.folder_path = gov.governing_folder WHERE grants.group_name IS NOT NULL),
members AS (
  SELECT DISTINCT group_name, nullif(lower(trim(email)), '') AS email FROM group_members
  WHERE nullif(lower(trim(email)), '') IS NOT NULL),
gperm AS (
  SELECT DISTINCT eff.file_id, members.email FROM eff JOIN members ON eff.group_name = members.group_name),
readers AS (
  SELECT d.file_id, list_sort(list_distinct(list(r.email) FILTER (WHERE r.email IS NOT NULL))) AS user_emails
  FROM (SELECT DISTINCT file_id FROM docs) d LEFT JOIN (
    SELECT file_id, email FROM gperm
    UNION ALL SELECT file_id, nullif(lower(trim(email)), '') FROM direct_grants) r ON d.file_id = r.file_id
  GROUP BY d.file_id)
"""

EFFECTIVE_GROUPS_SQL = f"WITH {_DOCS_SQL} SELECT file_id, group_name, governing_folder FROM eff"
GROUP_PERMISSIONS_SQL = f"WITH {_DOCS_SQL} SELECT file_id, email FROM gperm"
DOCUMENT_READERS_SQL = f"WITH {_DOCS_SQL} SELECT file_id, coalesce(user_emails, []) AS user_emails FROM readers"
USER_ACCESS_SUMMARY_SQL = f"""WITH {_DOCS_SQL}
SELECT email, count(*) AS readable_docs FROM (SELECT unnest(user_emails) AS email FROM readers) GROUP BY email"""
DOCUMENTS_WITHOUT_READERS_SQL = f"""WITH {_DOCS_SQL}
SELECT r.file_id, (SELECT min(full_name) FROM docs WHERE docs.file_id = r.file_id) AS full_name
FROM readers r WHERE len(coalesce(r.user_emails, [])) = 0"""
CHUNK_SEARCH_CORPUS_SQL = f"""WITH {_DOCS_SQL}
SELECT c.file_id, c.chunk_index, c.full_name, c.chunk, coalesce(r.user_emails, []) AS user_emails
FROM (SELECT DISTINCT metadata.id AS file_id, chunk_index, metadata.fullName AS full_name, chunk FROM docs_chunks) c
LEFT JOIN readers r ON c.file_id = r.file_id"""
PERMISSION_AUDIT_SQL = f"""WITH {_DOCS_SQL},
folders AS (SELECT folder_path AS folder FROM grants UNION SELECT folder FROM docs WHERE folder IS NOT NULL),
fgov AS (
  SELECT f.folder, max_by(g.folder_path, length(g.folder_path)) AS governing_folder
  FROM folders f JOIN (SELECT DISTINCT folder_path FROM grants) g
    ON f.folder = g.folder_path OR starts_with(f.folder, g.folder_path || '/') GROUP BY f.folder)
SELECT f.folder AS folder_path,
  f.folder IN (SELECT folder_path FROM grants) AS has_own_grants,
  fgov.governing_folder,
  coalesce((SELECT list_sort(list(DISTINCT group_name)) FROM grants g WHERE g.folder_path = fgov.governing_folder AND g.group_name IS NOT NULL), []) AS group_names,
  (SELECT count(DISTINCT m.email) FROM grants g JOIN members m ON g.group_name = m.group_name WHERE g.folder_path = fgov.governing_folder) AS member_count,
  (SELECT count(DISTINCT file_id) FROM docs WHERE docs.folder = f.folder) AS document_count
FROM folders f LEFT JOIN fgov ON f.folder = fgov.folder"""

ACL_CHUNK_SEARCH_SQL = f"""WITH {_DOCS_SQL},
c AS (
  SELECT row_number() OVER (ORDER BY file_id, chunk_index, full_name, chunk) AS rid, *,
         file_id || ':' || CAST(chunk_index AS VARCHAR) AS row_id,
         regexp_extract_all(lower(chunk), '[\\p{{L}}\\p{{N}}]+') AS toks
  FROM (SELECT DISTINCT metadata.id AS file_id, chunk_index, metadata.fullName AS full_name, chunk FROM docs_chunks)
  WHERE chunk IS NOT NULL),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM c),
tf AS (SELECT rid, term, count(*) AS tf FROM (SELECT rid, unnest(toks) AS term FROM c) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
qt AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '[\\p{{L}}\\p{{N}}]+')) AS term
       FROM search_requests),
kw AS (
  SELECT qt.request_id, c.rid, any_value(c.row_id) AS row_id,
         sum(ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (0.25 + 0.75 * len(c.toks) / stats.avgdl))) AS score
  FROM qt JOIN tf ON qt.term = tf.term JOIN df ON df.term = tf.term JOIN c ON c.rid = tf.rid, stats
  GROUP BY qt.request_id, c.rid HAVING score > 0),
ok AS (
  SELECT kw.* FROM kw JOIN c ON c.rid = kw.rid JOIN search_requests q ON q.request_id = kw.request_id
  JOIN readers r ON r.file_id = c.file_id
  WHERE list_contains(r.user_emails, lower(trim(q.user_email)))),
ranked AS (
  SELECT ok.*, row_number() OVER (PARTITION BY ok.request_id ORDER BY round(ok.score, 6) DESC, ok.row_id, ok.rid) AS rank
  FROM ok)
SELECT ranked.request_id, CAST(rank AS INTEGER) AS rank, ranked.row_id, c.full_name, c.chunk, ranked.score
FROM ranked JOIN c ON c.rid = ranked.rid JOIN search_requests q ON q.request_id = ranked.request_id
WHERE rank <= q.max_results"""
