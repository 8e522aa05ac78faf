"""The four structured tables, derived from the extraction landing table.

Each is a stateless, per-row function of the landing rows of one document type, so
the same code serves batch rebuilds and streaming refreshes. Every landing row
counts (repeats included); error and unparseable rows keep their row with NULL
fields in the one-row-per-document tables and yield nothing in the finding tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.payload import parse_payload, strip_hash

def zip_flatten(df: DataFrame, arrays: dict[str, Column], index_col: str = "finding_index",
                keep: list[str] | None = None) -> DataFrame:
    """One row per position of several parallel arrays, zipped to the shortest.

    A missing (NULL) array yields no rows for that input row; elements past the
    shortest array's length are dropped. ``index_col`` holds the 0-based position.
    """
    names = list(arrays)
    shortest = F.least(*[F.size(arrays[n]) for n in names]) if len(names) > 1 else F.size(arrays[names[0]])
    any_null = None
    for n in names:
        cond = arrays[n].isNull()
        any_null = cond if any_null is None else (any_null | cond)
    zipped = F.arrays_zip(*[arrays[n].alias(n) for n in names])
    limited = F.when(~any_null, F.slice(zipped, 1, shortest))
    base = keep if keep is not None else df.columns
    out = df.select(*base, F.posexplode(limited).alias(index_col, "__z"))
    return out.select(*base, *[F.col(f"__z.{n}").alias(n) for n in names], index_col)


def _of_type(raw: DataFrame, doc_type: str) -> DataFrame:
    return raw.where(F.col("doc_type") == doc_type)


def inspection_findings(raw: DataFrame) -> DataFrame:
    """One row per inspection finding; header fields repeated on each finding."""
    p = parse_payload(F.col("extracted"), "INSPECTION")
    rows = _of_type(raw, "INSPECTION").select(
        "file_id", "file_name", "extract_ts", p.alias("p"))
    flat = zip_flatten(
        rows,
        {"severity": F.col("p.findings.Severity"),
         "finding_description": F.col("p.findings.Description"),
         "corrective_action": F.col("p.findings.`Corrective Action`")},
        keep=["file_id", "file_name", "extract_ts", "p"])
    return flat.select(
        "file_id", "file_name",
        strip_hash(F.col("p.store_number")).alias("store_number"),
        F.col("p.store_location").alias("store_location"),
        F.col("p.inspection_date").alias("inspection_date"),
        F.col("p.inspection_type").alias("inspection_type"),
        F.col("p.inspector_name").alias("inspector_name"),
        F.col("p.overall_result").alias("overall_result"),
        "severity", "finding_description", "corrective_action",
        "extract_ts", F.col("finding_index").cast("int").alias("finding_index"))


def maintenance_orders(raw: DataFrame) -> DataFrame:
    """One row per work-order landing row; ``description`` becomes ``problem_description``."""
    p = parse_payload(F.col("extracted"), "MAINTENANCE")
    rows = _of_type(raw, "MAINTENANCE").select("file_id", "file_name", "extract_ts", p.alias("p"))
    return rows.select(
        "file_id", "file_name",
        F.col("p.wo_number").alias("wo_number"),
        strip_hash(F.col("p.store_number")).alias("store_number"),
        F.col("p.store_location").alias("store_location"),
        F.col("p.date_opened").alias("date_opened"),
        F.col("p.date_closed").alias("date_closed"),
        F.col("p.priority").alias("priority"),
        F.col("p.category").alias("category"),
        F.col("p.equipment").alias("equipment"),
        F.col("p.description").alias("problem_description"),
        F.col("p.resolution").alias("resolution"),
        F.col("p.cost").alias("cost"),
        F.col("p.status").alias("status"),
        "extract_ts")


def incident_reports(raw: DataFrame) -> DataFrame:
    """One row per incident landing row; severity kept whole."""
    p = parse_payload(F.col("extracted"), "INCIDENT")
    rows = _of_type(raw, "INCIDENT").select("file_id", "file_name", "extract_ts", p.alias("p"))
    return rows.select(
        "file_id", "file_name",
        strip_hash(F.col("p.store_number")).alias("store_number"),
        F.col("p.store_location").alias("store_location"),
        F.col("p.incident_date").alias("incident_date"),
        F.col("p.incident_type").alias("incident_type"),
        F.col("p.severity").alias("severity"),
        F.col("p.reported_by").alias("reported_by"),
        F.col("p.description").alias("description"),
        F.col("p.root_cause").alias("root_cause"),
        F.col("p.corrective_actions").alias("corrective_actions"),
        F.col("p.estimated_cost").alias("estimated_cost"),
        "extract_ts")


def planogram_findings(raw: DataFrame) -> DataFrame:
    """One row per planogram finding; identical findings are all kept."""
    p = parse_payload(F.col("extracted"), "PLANOGRAM")
    rows = _of_type(raw, "PLANOGRAM").select("file_id", "file_name", "extract_ts", p.alias("p"))
    flat = zip_flatten(
        rows,
        {"compliance_status": F.col("p.findings.Status"),
         "finding_description": F.col("p.findings.Description")},
        keep=["file_id", "file_name", "extract_ts", "p"])
    return flat.select(
        "file_id", "file_name",
        strip_hash(F.col("p.store_number")).alias("store_number"),
        F.col("p.store_location").alias("store_location"),
        F.col("p.audit_date").alias("audit_date"),
        F.col("p.department").alias("department"),
        F.col("p.planogram_id").alias("planogram_id"),
        F.col("p.overall_compliance").alias("overall_compliance"),
        "compliance_status", "finding_description",
        "extract_ts", F.col("finding_index").cast("int").alias("finding_index"))


BUILDERS = {
    "inspection_findings": inspection_findings,
    "maintenance_orders": maintenance_orders,
    "incident_reports": incident_reports,
    "planogram_findings": planogram_findings,
}


def structured_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """All four structured tables of one landing table."""
    return {name: build(raw) for name, build in BUILDERS.items()}


# DuckDB SQL stating the same tables over a view named doc_extract_raw. JSON
# values are read as text; json_extract_string returns strings unquoted.
INSPECTION_FINDINGS_SQL = """
WITH r AS (
  SELECT file_id, file_name, extract_ts,
         CASE WHEN json_valid(extracted) AND json_type(extracted) = 'OBJECT' THEN extracted END AS j
  FROM doc_extract_raw WHERE doc_type = 'INSPECTION'
), a AS (
  SELECT *,
    CASE WHEN json_type(j, '$.findings.Severity') = 'ARRAY' THEN CAST(json_extract(j, '$.findings.Severity') AS JSON[]) END AS sev,
    CASE WHEN json_type(j, '$.findings.Description') = 'ARRAY' THEN CAST(json_extract(j, '$.findings.Description') AS JSON[]) END AS des,
    CASE WHEN json_type(j, '$.findings."Corrective Action"') = 'ARRAY' THEN CAST(json_extract(j, '$.findings."Corrective Action"') AS JSON[]) END AS cor
  FROM r
), e AS (
  SELECT a.*, i FROM a, range(least(len(sev), len(des), len(cor))) t(i)
  WHERE sev IS NOT NULL AND des IS NOT NULL AND cor IS NOT NULL
)
SELECT file_id, file_name,
  replace(json_extract_string(j, '$.store_number'), '#', '') AS store_number,
  json_extract_string(j, '$.store_location') AS store_location,
  json_extract_string(j, '$.inspection_date') AS inspection_date,
  json_extract_string(j, '$.inspection_type') AS inspection_type,
  json_extract_string(j, '$.inspector_name') AS inspector_name,
  json_extract_string(j, '$.overall_result') AS overall_result,
  json_extract_string(sev[i + 1], '$') AS severity,
  json_extract_string(des[i + 1], '$') AS finding_description,
  json_extract_string(cor[i + 1], '$') AS corrective_action,
  extract_ts, CAST(i AS INTEGER) AS finding_index
FROM e
"""

MAINTENANCE_ORDERS_SQL = """
WITH r AS (
  SELECT file_id, file_name, extract_ts,
         CASE WHEN json_valid(extracted) AND json_type(extracted) = 'OBJECT' THEN extracted END AS j
  FROM doc_extract_raw WHERE doc_type = 'MAINTENANCE'
)
SELECT file_id, file_name,
  json_extract_string(j, '$.wo_number') AS wo_number,
  replace(json_extract_string(j, '$.store_number'), '#', '') AS store_number,
  json_extract_string(j, '$.store_location') AS store_location,
  json_extract_string(j, '$.date_opened') AS date_opened,
  json_extract_string(j, '$.date_closed') AS date_closed,
  json_extract_string(j, '$.priority') AS priority,
  json_extract_string(j, '$.category') AS category,
  json_extract_string(j, '$.equipment') AS equipment,
  json_extract_string(j, '$.description') AS problem_description,
  json_extract_string(j, '$.resolution') AS resolution,
  json_extract_string(j, '$.cost') AS cost,
  json_extract_string(j, '$.status') AS status,
  extract_ts
FROM r
"""

INCIDENT_REPORTS_SQL = """
WITH r AS (
  SELECT file_id, file_name, extract_ts,
         CASE WHEN json_valid(extracted) AND json_type(extracted) = 'OBJECT' THEN extracted END AS j
  FROM doc_extract_raw WHERE doc_type = 'INCIDENT'
)
SELECT file_id, file_name,
  replace(json_extract_string(j, '$.store_number'), '#', '') AS store_number,
  json_extract_string(j, '$.store_location') AS store_location,
  json_extract_string(j, '$.incident_date') AS incident_date,
  json_extract_string(j, '$.incident_type') AS incident_type,
  json_extract_string(j, '$.severity') AS severity,
  json_extract_string(j, '$.reported_by') AS reported_by,
  json_extract_string(j, '$.description') AS description,
  json_extract_string(j, '$.root_cause') AS root_cause,
  json_extract_string(j, '$.corrective_actions') AS corrective_actions,
  json_extract_string(j, '$.estimated_cost') AS estimated_cost,
  extract_ts
FROM r
"""

PLANOGRAM_FINDINGS_SQL = """
WITH r AS (
  SELECT file_id, file_name, extract_ts,
         CASE WHEN json_valid(extracted) AND json_type(extracted) = 'OBJECT' THEN extracted END AS j
  FROM doc_extract_raw WHERE doc_type = 'PLANOGRAM'
), a AS (
  SELECT *,
    CASE WHEN json_type(j, '$.findings.Status') = 'ARRAY' THEN CAST(json_extract(j, '$.findings.Status') AS JSON[]) END AS st,
    CASE WHEN json_type(j, '$.findings.Description') = 'ARRAY' THEN CAST(json_extract(j, '$.findings.Description') AS JSON[]) END AS des
  FROM r
), e AS (
  SELECT a.*, i FROM a, range(least(len(st), len(des))) t(i)
  WHERE st IS NOT NULL AND des IS NOT NULL
)
SELECT file_id, file_name,
  replace(json_extract_string(j, '$.store_number'), '#', '') AS store_number,
  json_extract_string(j, '$.store_location') AS store_location,
  json_extract_string(j, '$.audit_date') AS audit_date,
  json_extract_string(j, '$.department') AS department,
  json_extract_string(j, '$.planogram_id') AS planogram_id,
  json_extract_string(j, '$.overall_compliance') AS overall_compliance,
  json_extract_string(st[i + 1], '$') AS compliance_status,
  json_extract_string(des[i + 1], '$') AS finding_description,
  extract_ts, CAST(i AS INTEGER) AS finding_index
FROM e
"""

# CTE prefix that defines the four structured tables from the landing table.
STRUCTURED_CTES = (
    f"WITH inspection_findings AS ({INSPECTION_FINDINGS_SQL}),\n"
    f"maintenance_orders AS ({MAINTENANCE_ORDERS_SQL}),\n"
    f"incident_reports AS ({INCIDENT_REPORTS_SQL}),\n"
    f"planogram_findings AS ({PLANOGRAM_FINDINGS_SQL})\n"
)
