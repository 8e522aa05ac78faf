"""How far each document got, and how well its stored extraction agrees with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.payload import DOC_TYPES, is_json_object, strip_hash
from shelfdocs.functions.text import strip_ws
from shelfdocs.operators.catalog import document_catalog
from shelfdocs.plans.reports import classify_quarantine_reason

# Minutes a document may take from its first loaded chunk to its first extraction.
DEADLINE_MINUTES = 7


def document_progress(chunks: DataFrame, manifest: DataFrame, classified: DataFrame, extracted: DataFrame,
                      deadline_minutes: int = DEADLINE_MINUTES) -> DataFrame:
    """One row per chunked document: its state, its first times and whether it was in time.

    Each table contributes rows of one shape, which are grouped by document in a single
    shuffle after partial aggregation, so repeated chunks and landing rows cost little and
    change nothing. Rows of documents without chunks drop out.
    """
    facts = {"loaded_ts": "timestamp_ntz", "classified_ts": "timestamp_ntz", "extracted_ts": "timestamp_ntz",
             "chunked": "boolean", "catalogued": "boolean", "known_type": "boolean", "usable": "boolean"}

    def part(rows: DataFrame, file_id: str, **known: Column) -> DataFrame:
        return rows.select(F.col(file_id).alias("file_id"),
                           *[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in facts.items()])

    parts = [
        part(chunks, "metadata.id", loaded_ts=F.col("loaded_ts"), chunked=F.lit(True)),
        part(document_catalog(chunks, manifest), "file_id", catalogued=F.lit(True)),
        part(classified, "file_id", classified_ts=F.col("classify_ts"),
             known_type=F.coalesce(F.col("doc_type").isin(DOC_TYPES), F.lit(False))),
        part(classify_quarantine_reason(extracted), "file_id", extracted_ts=F.col("extract_ts"),
             usable=F.col("reason").isNull()),
    ]
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    documents = rows.where(F.col("file_id").isNotNull()).groupBy("file_id").agg(
        *[(F.min if kind == "timestamp_ntz" else F.max)(name).alias(name) for name, kind in facts.items()])
    state = (F.when(F.col("usable"), "structured")
             .when(F.col("usable").isNotNull(), "quarantined")
             .when(F.col("known_type"), "awaiting_extraction")
             .when(F.col("known_type").isNotNull(), "unknown_type")
             .when(F.col("catalogued"), "awaiting_classification")
             .otherwise("not_staged"))
    deadline = F.col("loaded_ts") + F.make_dt_interval(mins=F.lit(deadline_minutes))
    return documents.where("chunked").select(
        "file_id", state.alias("state"), "loaded_ts", "classified_ts", "extracted_ts",
        (F.col("extracted_ts") <= deadline).alias("in_time"))


def _comparable(field: Column, value: Column) -> Column:
    """A payload value as text to compare: trimmed, store numbers without '#'."""
    return strip_ws(F.when(field == "store_number", strip_hash(value)).otherwise(value))


def _named_arrays(value: Column) -> Column:
    """A findings object as its (name, elements) pairs in name order; NULL when it is none."""
    return F.array_sort(F.map_entries(F.from_json(value, "map<string, array<string>>")))


def extraction_accuracy(extracted: DataFrame, truth: DataFrame) -> DataFrame:
    """Agreement of stored extractions with ``truth``, per model version, type and field.

    ``truth`` holds landing rows extracted afresh from the staged files. Every stored row
    with a true row of the same path and type counts, repeats included; the fields are those
    of the true payload. The per-field rows are partially aggregated before the shuffle.
    """
    as_map = "map<string, string>"
    true_rows = truth.where(F.col("extracted").isNotNull()).select(
        "relative_path", "doc_type", F.col("extracted").alias("true_payload"))
    stored = extracted.select("model_version", "relative_path", "doc_type",
                              F.when(is_json_object(F.col("extracted")), F.from_json("extracted", as_map)).alias("stored"))
    fields = (stored.join(true_rows, ["relative_path", "doc_type"])
              .select("model_version", "doc_type", "stored", F.explode(F.from_json("true_payload", as_map)).alias("field", "true"))
              .select("model_version", "doc_type", "field", "true", F.col("stored")[F.col("field")].alias("found")))
    field, true, found = F.col("field"), F.col("true"), F.col("found")
    same = F.when(field == "findings", _named_arrays(true).eqNullSafe(_named_arrays(found))) \
        .otherwise(_comparable(field, true) == _comparable(field, found))
    verdict = (F.when(true.isNull() & found.isNull(), "matched").when(found.isNull(), "missing")
               .when(true.isNull(), "invented").when(same, "matched").otherwise("wrong"))
    return (fields.select("model_version", "doc_type", "field", verdict.alias("verdict"))
            .groupBy("model_version", "doc_type", "field")
            .agg(F.count(F.lit(1)).alias("documents"),
                 *[F.count_if(F.col("verdict") == v).alias(v) for v in ("matched", "missing", "invented", "wrong")]))
