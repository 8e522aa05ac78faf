"""A document quality classifier that needs no labels.

Several simple rules each call a document clean or junk, or abstain. None is right always,
and they overlap. Expectation-maximisation over how often each combination of verdicts
occurs in the whole collection estimates how accurate each rule is, and from that the
chance that a document is clean. A linear scorer over hashed text signals is trained on
these chances, so it also judges by signals that no rule looks at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log2

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.llm.text_statistics import FIELDS, statistics
from shelfdocs.llm.words import text_bytes
from shelfdocs.session import fresh_work_dir

#: Documents the scorer is trained on, picked by a hash of their text.
TRAINING_ROWS = 20_000
HASHED_SIGNALS = 1 << 14
CLEAN, JUNK, ABSTAIN = 1, 2, 0
#: Belief held before looking: how often a rule calls a clean document junk, or abstains.
#: It outweighs the documents by ``BELIEF`` to 1. Kinds of junk differ, so that most rules
#: miss most junk; without this anchor a rule alone in seeing one kind would pass for wrong.
FALSE_ALARMS, NO_VERDICT, BELIEF = 0.001, 0.02, 20.0

#: A rule's count, the count it is divided by (or none for thousandths), the share up to which it says clean, and the
#: share from which it says junk; where the first limit is the larger one, low shares are junk.
RULES: dict[str, tuple[str, str | None, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.25),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.50),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.10, 0.60),
    "variety": ("variety", None, 0.88, 0.80),
    "capitals": ("n_upper", "n_words", 0.05, 0.30),
    "punctuation": ("n_punctuated", "n_words", 0.05, 0.30),
    "digits": ("n_digits", "word_chars", 0.05, 0.60),
}

_SHAPES = bytes(0x41 if 65 <= b <= 90 else 0x30 if 48 <= b <= 57 else 0x61 if b >= 97 and b <= 122 or b > 127
                else b for b in range(256))


def _share(counts: dict[str, int], part: str, whole: str | None) -> float:
    return counts[part] / (max(counts[whole], 1) if whole else 1000)


def verdicts(counts: dict[str, int]) -> list[int]:
    """Each rule's verdict on a document with a word."""
    found = []
    for part, whole, clean, junk in RULES.values():
        share = _share(counts, part, whole)
        low, high = (share <= clean, share >= junk) if clean < junk else (share >= clean, share <= junk)
        found.append(CLEAN if low else JUNK if high else ABSTAIN)
    return found


def signals(text: str | None, counts: dict[str, int]) -> list[str]:
    """What the scorer sees: how words end and how common that is, and shares of counts."""
    n = max(counts["n_words"], 1)
    ends = Counter(word[-3:] for word in text_bytes(text).translate(_SHAPES).split())
    found = [f"end {end.decode()} {int(log2(count / n))}" for end, count in ends.items() if count * 64 >= n]
    for part, whole, *_ in RULES.values():
        found.append(f"{part} {round(8 * _share(counts, part, whole))}")
    return found


def _look(text: Column) -> Column:
    """The rules' verdicts as one number in base 3 (null without words), and the signals."""

    @F.pandas_udf("votes int, signals array<string>")
    def of(texts: pd.Series) -> pd.DataFrame:
        votes, seen = [], []
        for text in texts:
            counts = dict(zip(FIELDS, statistics(text)))
            votes.append(sum(v * 3 ** k for k, v in enumerate(verdicts(counts))) if counts["n_words"] else None)
            seen.append(signals(text, counts))
        return pd.DataFrame({"votes": pd.array(votes, "Int32"), "signals": seen})

    return of(text)


def clean_chances(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that documents with each combination of verdicts are clean, by EM.

    ``votes`` has a row per combination and a column per rule. Starts from the majority.
    Also returns how often each rule that says something is right, by rule.
    """
    believed = BELIEF * counts.sum() * np.array([NO_VERDICT, 1 - NO_VERDICT - FALSE_ALARMS, FALSE_ALARMS])
    said = np.stack([votes == v for v in (ABSTAIN, CLEAN, JUNK)], axis=2).astype(float)
    chance = (said[:, :, CLEAN].sum(1) + 0.5) / (said[:, :, 1:].sum((1, 2)) + 1.0)
    for _ in range(rounds):
        weights = np.stack([chance * counts, (1 - chance) * counts])
        # Add-one smoothing keeps a verdict never seen in a class possible.
        given = np.einsum("cp,prv->crv", weights, said) + 1.0
        given[0] += believed
        given /= given.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1.0) / (counts.sum() + 2.0)
        logs = np.log(prior)[:, None] + np.einsum("prv,crv->cp", said, np.log(given))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    right = prior[0] * given[0, :, CLEAN] + prior[1] * given[1, :, JUNK]
    spoken = prior @ given[:, :, 1:].sum(2)
    return chance, right / spoken


def train_quality_classifier(docs: DataFrame, training_rows: int = TRAINING_ROWS,
                             text_col: str = "text", score_col: str = "quality") -> Callable[[DataFrame], DataFrame]:
    """Learn from a collection what its junk looks like.

    Returns a function that adds ``score_col``, the chance from 0 to 1 that a document is
    clean, to a DataFrame with the same text column. The rules' accuracies come from all
    documents; the scorer is trained on about ``training_rows`` of them. Texts without a
    word are quality 0. Without any text with a word, every other text is quality 1.
    """
    # Rows are chosen after reading back: a condition on the verdicts before that would judge every text twice.
    seen = materialise(
        on_workers(docs).select(F.xxhash64(text_col).alias("digest"), _look(F.col(text_col)).alias("look"))
        .select("digest", "look.votes", "look.signals"), "quality-signals").where("votes is not null")
    # At most 3 to the power of the number of rules rows.
    combinations = seen.groupBy("votes").count().orderBy("votes").collect()
    if not combinations:
        return lambda frame: frame.withColumn(score_col, F.when(_has_word(text_col), 1.0).otherwise(0.0))
    codes = np.array([row["votes"] for row in combinations])
    counts = np.array([row["count"] for row in combinations], float)
    votes = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    chance, _ = clean_chances(votes, counts)
    chances = seen.sparkSession.createDataFrame(
        [(int(v), float(c)) for v, c in zip(codes, chance)], "votes int, chance double")

    share = min(1.0, training_rows / counts.sum())
    picked = seen.where(F.pmod("digest", F.lit(1_000_000)) < int(share * 1_000_000) + 1).join(F.broadcast(chances), "votes")
    # A document that is clean with chance p counts as p clean documents and 1 - p junk ones.
    training = picked.select("signals", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))).alias("as")).select(
        "signals", "as.label", "as.weight").where("weight > 0.001")
    hashing = HashingTF(numFeatures=HASHED_SIGNALS, binary=True, inputCol="signals", outputCol="hashed")
    scorer = LogisticRegression(featuresCol="hashed", weightCol="weight", regParam=1e-4, maxIter=50)
    hashed = materialise(hashing.transform(training).drop("signals"), "quality-training")
    # A fitted model holds on to its session, which cannot always be sent to executors; a loaded one does not.
    path = fresh_work_dir(docs.sparkSession, "quality-model")
    PipelineModel([hashing, scorer.fit(hashed)]).save(path)
    model = PipelineModel.load(path)

    def score(frame: DataFrame) -> DataFrame:
        # The frame's own columns wait in a struct, so that no name clashes with the model's.
        looked = frame.select(F.struct(*frame.columns).alias("row"), _look(F.col(text_col)).alias("look"))
        scored = model.transform(looked.select("row", "look.votes", "look.signals"))
        clean = F.when(F.col("votes").isNull(), 0.0).otherwise(vector_to_array("probability")[1])
        return scored.select("row.*", clean.alias(score_col))

    return score


def _has_word(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
