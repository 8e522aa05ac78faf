"""Document classification: a title rule by default, or a trained Spark ML model.

The default classifier reads the title (first non-blank line) and maps it to one
of four labels; the label maps to a document type, and anything else, NULL
included, is ``UNKNOWN``. ``train_classifier`` fits a distributed text model on the
labels earlier runs stored, for libraries whose titles do not follow the layouts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer,
                                VarianceThresholdSelector)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdocs.functions.text import title_line
from shelfdocs.session import fresh_work_dir
from shelfdocs.sources.staged import decode_text, file_id_of

# The classifier's labels and the document type each maps to.
LABEL_TO_TYPE = {
    "Inspection Report": "INSPECTION",
    "Maintenance Work Order": "MAINTENANCE",
    "Incident Report": "INCIDENT",
    "Planogram Audit": "PLANOGRAM",
}
UNKNOWN = "UNKNOWN"
ALL_TYPES = list(LABEL_TO_TYPE.values()) + [UNKNOWN]


def label_of_title(title: Column) -> Column:
    """Label from a title; case-sensitive; NULL when no rule applies."""
    return (F.when(title.endswith("INSPECTION"), F.lit("Inspection Report"))
            .when(title == "MAINTENANCE WORK ORDER", F.lit("Maintenance Work Order"))
            .when(title == "STORE INCIDENT REPORT", F.lit("Incident Report"))
            .when(title == "PLANOGRAM COMPLIANCE AUDIT", F.lit("Planogram Audit")))


def doc_type_of_label(label: Column) -> Column:
    expr = None
    for lab, typ in LABEL_TO_TYPE.items():
        expr = (F.when(label == lab, F.lit(typ)) if expr is None else expr.when(label == lab, F.lit(typ)))
    return expr.otherwise(F.lit(UNKNOWN))


def classify_text(text: Column) -> tuple[Column, Column]:
    """(classify_label, doc_type) of a document text."""
    label = label_of_title(title_line(text))
    return label, doc_type_of_label(label)


def classify_documents(staged: DataFrame) -> DataFrame:
    """Every staged file with its label and document type."""
    text, _ = decode_text(F.col("content"))
    label, doc_type = classify_text(text)
    return staged.select("path", file_id_of(F.col("path")).alias("file_id"),
                         label.alias("classify_label"), doc_type.alias("doc_type"))


def classification_audit(classified: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored document types against the title rule's, counted per pair.

    Files are classified map-side first, so only (path, type) pairs are shuffled to
    the join with the stored rows.
    """
    rule = classify_documents(staged).select(F.col("path").alias("staged_file_path"),
                                             F.col("doc_type").alias("rule_doc_type"))
    joined = classified.select(F.col("doc_type").alias("stored_doc_type"), "staged_file_path") \
        .join(rule, "staged_file_path", "left")
    return (joined.select("stored_doc_type", F.coalesce("rule_doc_type", F.lit("MISSING")).alias("rule_doc_type"))
            .groupBy("stored_doc_type", "rule_doc_type").agg(F.count(F.lit(1)).alias("docs")))


# DuckDB statement of the title rule: the first line with a non-space character,
# trimmed (lines split at LF).
_TITLE_SQL = """
  CASE WHEN text IS NOT NULL THEN nullif(trim(regexp_extract(text, '^\\s*([^\\n]*)', 1), ' \t\r\n'), '') END"""

CLASSIFY_DOCUMENTS_SQL = f"""
WITH t AS (
  SELECT path, CASE WHEN octet_length(content) > 0 THEN TRY(decode(content)) END AS text FROM staged_files),
l AS (
  SELECT path, {_TITLE_SQL} AS title FROM t),
c AS (
  SELECT path, split_part(path, '_', 1) AS file_id,
    CASE WHEN ends_with(title, 'INSPECTION') THEN 'Inspection Report'
         WHEN title = 'MAINTENANCE WORK ORDER' THEN 'Maintenance Work Order'
         WHEN title = 'STORE INCIDENT REPORT' THEN 'Incident Report'
         WHEN title = 'PLANOGRAM COMPLIANCE AUDIT' THEN 'Planogram Audit' END AS classify_label
  FROM l)
SELECT path, file_id, classify_label,
  CASE classify_label WHEN 'Inspection Report' THEN 'INSPECTION'
    WHEN 'Maintenance Work Order' THEN 'MAINTENANCE' WHEN 'Incident Report' THEN 'INCIDENT'
    WHEN 'Planogram Audit' THEN 'PLANOGRAM' ELSE 'UNKNOWN' END AS doc_type
FROM c
"""

CLASSIFICATION_AUDIT_SQL = f"""
WITH rule AS ({CLASSIFY_DOCUMENTS_SQL})
SELECT r.doc_type AS stored_doc_type, coalesce(rule.doc_type, 'MISSING') AS rule_doc_type, count(*) AS docs
FROM doc_classify_raw r LEFT JOIN rule ON rule.path = r.staged_file_path GROUP BY ALL
"""


# -- trained model -----------------------------------------------------------------

def _model_text(text: Column) -> Column:
    """Model input: the title's words, marked so they weigh apart from body words,
    followed by the whole text."""
    title = F.coalesce(title_line(text), F.lit(""))
    marked = F.regexp_replace(F.lower(title), r"([\p{L}\p{N}]+)", "title_$1")
    return F.concat_ws(" ", marked, F.coalesce(text, F.lit("")))


def train_classifier(training: DataFrame, text_col: str = "text", label_col: str = "doc_type",
                     num_features: int = 1 << 18, max_iter: int = 50) -> PipelineModel:
    """Fit a multinomial logistic regression over hashed TF-IDF features.

    Training is distributed (tree aggregation of gradients); the fitted model is a
    ``PipelineModel`` whose ``transform`` adds ``predicted_doc_type``.
    """
    prepared = training.select(_model_text(F.col(text_col)).alias("model_text"),
                               F.col(label_col).alias("label_str"))
    words = RegexTokenizer(inputCol="model_text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True)
    counts = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    # Every fitting step reads these word counts; the files themselves are decoded once.
    path = fresh_work_dir(training.sparkSession, "word-counts")
    counts.transform(words.transform(prepared)).select("label_str", "tf").write.parquet(path)
    rows = training.sparkSession.read.parquet(path)
    weights = IDF(inputCol="tf", outputCol="weighted").fit(rows)
    weighted = weights.transform(rows)
    # Most hash buckets hold no word, and one that never varies gets no weight. Each step of the fit
    # sends a number per bucket and class between the driver and all tasks, so only the others take part.
    varied = VarianceThresholdSelector(featuresCol="weighted", outputCol="features").fit(weighted)
    stages = [words, counts, weights, varied]
    if not varied.selectedFeatures:
        stages = [words, counts, weights.copy({weights.outputCol: "features"})]
    labels = StringIndexer(inputCol="label_str", outputCol="label", handleInvalid="keep").fit(rows)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1e-4,
                               family="multinomial").fit(labels.transform(PipelineModel(stages[2:]).transform(rows)))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_doc_type", labels=labels.labels)
    return PipelineModel(stages=[*stages, model, decoder])


def classify_with_model(docs: DataFrame, model: PipelineModel, text_col: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """Predict a document type per row with a fitted pipeline; rows without text get
    ``UNKNOWN`` instead of failing."""
    keep = keep or [c for c in docs.columns if c != text_col]
    with_text = docs.where(F.col(text_col).isNotNull())
    without = docs.where(F.col(text_col).isNull()).select(*keep, F.lit(UNKNOWN).alias("doc_type"))
    scored = model.transform(with_text.withColumn("model_text", _model_text(F.col(text_col))))
    predicted = scored.select(*keep, F.when(F.col("predicted_doc_type").isin(ALL_TYPES),
                                            F.col("predicted_doc_type"))
                              .otherwise(F.lit(UNKNOWN)).alias("doc_type"))
    return predicted.unionByName(without)
