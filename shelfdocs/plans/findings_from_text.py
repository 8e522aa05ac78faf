"""Critical findings per store computed straight from staged document files.

The whole path in one plan: decode, classify by title, extract the findings table
of each inspection, pair the arrays by position (shortest wins), count Critical and
Major findings per store. All steps are built-in expressions, so the scan, the
regular expressions and the partial aggregation run in one code-generated stage
before the single shuffle keyed on store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.payload import strip_hash
from shelfdocs.operators.extract import extract_inspections
from shelfdocs.operators.structured import zip_flatten
from shelfdocs.plans.reports import SERIOUS_SEVERITIES


def critical_findings_from_text(staged: DataFrame, severities: list[str] | None = None) -> DataFrame:
    sev = severities or SERIOUS_SEVERITIES
    docs = extract_inspections(staged).select("store_number", "severities", "descriptions",
                                              "corrective_actions")
    findings = zip_flatten(docs, {"severity": F.col("severities"),
                                  "finding_description": F.col("descriptions"),
                                  "corrective_action": F.col("corrective_actions")},
                           keep=["store_number"])
    return (findings.where(F.col("severity").isin(sev))
            .groupBy(strip_hash(F.col("store_number")).alias("store_number"))
            .agg(F.count(F.lit(1)).alias("critical_findings"))
            .orderBy(F.desc("critical_findings"), F.asc_nulls_last("store_number")))
