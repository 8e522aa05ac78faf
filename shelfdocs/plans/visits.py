"""What followed each inspection with serious findings, until the store's next inspection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdocs.functions.payload import parse_payload, strip_hash
from shelfdocs.functions.text import strip_ws
from shelfdocs.operators.structured import incident_reports, inspection_findings, maintenance_orders
from shelfdocs.plans.reports import SERIOUS_SEVERITIES

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def written_date(value: Column) -> Column:
    """The date a text starts with, as ``March 5, 2026`` or ``2026-03-05``; NULL when it
    starts with neither or names an impossible day. What follows the date is ignored."""
    text = strip_ws(value)
    long = r"^([A-Za-z]+) (\d{1,2}), (?!0000)(\d{4})"
    iso = F.regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(text, long, 1)))
    spelled = F.concat_ws("-", F.regexp_extract(text, long, 3), month.cast("string"), F.regexp_extract(text, long, 2))
    return F.when(iso != "", iso).when(month > 0, spelled).try_cast("date")


def _dated(rows: DataFrame, date: str, *keep: Column) -> DataFrame:
    return (rows.select("store_number", written_date(F.col(date)).alias("day"), *keep)
            .where(F.col("store_number").isNotNull() & F.col("day").isNotNull()))


def inspection_follow_up(raw: DataFrame) -> DataFrame:
    """One row per (store, inspection date) with serious findings: the work orders opened and
    incidents from that day until the store's next inspection, and what that one found.

    Events meet their visit through a calendar of (store, day) rows. Its windows hold at most
    one row per day of a store, however many documents the store has; the events themselves
    are joined by store and day and never sorted by store.
    """
    payload = parse_payload(F.col("extracted"), "INSPECTION")
    headers = raw.where(F.col("doc_type") == "INSPECTION").select(
        strip_hash(payload["store_number"]).alias("store_number"), payload["inspection_date"].alias("inspection_date"))
    finding = F.struct("file_id", "finding_index")
    serious = _dated(inspection_findings(raw).where(F.col("severity").isin(SERIOUS_SEVERITIES)),
                     "inspection_date", finding.alias("finding"))
    visits = (_dated(headers, "inspection_date").distinct()
              .withColumn("finding", F.lit(None).cast(serious.schema["finding"].dataType))
              .unionByName(serious).groupBy("store_number", "day")
              .agg(F.count_distinct("finding").alias("serious_findings")))
    by_day = Window.partitionBy("store_number").orderBy("day")
    visits = visits.select("*", F.lead("day").over(by_day).alias("next_inspection_date"),
                           F.lead("serious_findings").over(by_day).alias("next_serious_findings"))

    events = (_dated(maintenance_orders(raw), "date_opened", F.col("file_id"), F.lit("order").alias("kind"))
              .unionByName(_dated(incident_reports(raw), "incident_date", F.col("file_id"), F.lit("incident").alias("kind")))
              .distinct())
    calendar = (visits.select("store_number", "day", F.col("day").alias("visit"))
                .unionByName(events.select("store_number", "day", F.lit(None).cast("date").alias("visit")).distinct())
                .groupBy("store_number", "day").agg(F.max("visit").alias("visit"))
                .select("store_number", "day", F.last("visit", ignorenulls=True).over(by_day).alias("visit"))
                .where(F.col("visit").isNotNull()))
    followed = (events.join(calendar, ["store_number", "day"])
                .select("store_number", F.col("visit").alias("day"), "kind", "file_id").distinct()
                .groupBy("store_number", "day")
                .agg(F.count_if(F.col("kind") == "order").alias("orders_opened"),
                     F.count_if(F.col("kind") == "incident").alias("incidents")))
    return (visits.where("serious_findings > 0").join(followed, ["store_number", "day"], "left")
            .select("store_number", F.col("day").alias("inspection_date"), "serious_findings",
                    F.coalesce("orders_opened", F.lit(0)).alias("orders_opened"),
                    F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    "next_inspection_date", "next_serious_findings"))
