"""Store briefing: the data behind "what is going on at this store?".

For every request that names a store, the seven store measures side by side plus
the best raw-document passages the requesting user may read from that store's
documents. Measures come from per-store aggregates (no row-level fan-out);
passages come from permission-filtered chunk search restricted to documents whose
extracted store is the requested one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.payload import strip_hash
from shelfdocs.operators import metrics, search
from shelfdocs.operators.permissions import Access


def document_stores(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (file_id, store_number) over the four structured tables."""
    parts = [t.select("file_id", "store_number") for t in tables.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("store_number").isNotNull()).distinct()


def store_briefing(tables: dict[str, DataFrame], chunk_index: search.SearchIndex, access: Access,
                   requests: DataFrame) -> DataFrame:
    """One row per request with a store filter: store measures and readable passages."""
    reqs = (requests.where(F.col("filter_store").isNotNull())
            .withColumn("store_number", strip_hash(F.col("filter_store"))))
    measures = metrics.related_metrics(tables["inspection_findings"], tables["maintenance_orders"],
                                       tables["incident_reports"], tables["planogram_findings"])
    hits = search.acl_chunk_search(chunk_index, access, reqs, stores=document_stores(tables))
    passages = (hits.groupBy("request_id")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "row_id", "full_name", "chunk", "score")))
                     .alias("passages")))
    out = (reqs.select("request_id", "store_number", "user_email", "query_text")
           .join(measures, "store_number", "left")
           .join(passages, "request_id", "left"))
    counts = [c for c in measures.columns if c != "store_number"]
    return out.select("request_id", "store_number", "user_email", "query_text",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce("passages", F.array().cast(passages.schema["passages"].dataType)).alias("passages"))
