"""Each operator of this package applied to a folder of tables, as (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfdocs.llm import (decontamination, license_scan, line_dedup, mixing, quality_classifier,
                           quality_rules, simhash, suffix_dedup, token_alignment, token_files, toxicity, whitening)
from shelfdocs.llm.tables import read_table


def quality_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_classifier.train_quality_classifier(docs)
    return score(docs).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def source_mixing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that sources meet their target weights."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def simhash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written to files and read back."""
    return token_files.tokenise_and_verify(read_table(spark, tables_dir, "documents"))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of fixed and learned rules."""
    judged = quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def license_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licences(read_table(spark, tables_dir, "documents"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "labels"))


def suffix_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of every document that occur more than once word for word."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def line_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten documents or more have, and what is left."""
    docs = read_table(spark, tables_dir, "documents")
    cleaned = line_dedup.drop_common_lines(docs, line_dedup.index_lines(docs, least_documents=10, least_chars=1))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens group in every document, and how usual their pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components, each with variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=32)
