"""A toxicity score learned from labelled documents.

Boosted trees judge a few dense features of a text: how densely words of a lexicon of abuse
occur, how close to "you" they stand, and rates of capitals, punctuation and disguised
spelling. The lexicon starts from known insults and grows by word stems that are
significantly more common in toxic training documents, so it covers other languages too.
An isotonic fit on documents that the trees have not seen turns their output into chances.
"""

from __future__ import annotations

import string
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.llm.words import text_bytes, window_hashes, word_ids

#: English insults that count without being learned.
INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine tu te toi ton vous votre tú ti usted".split())

#: Labelled documents that the lexicon and the trees are learned from, picked by a hash of their id.
LABELLED_ROWS = 12_000
STEM_LENGTHS = (4, 5, 6)
LEAST_DOCUMENTS = 4
LEXICON_ROWS = 5_000
NEAR = 3
DECISION = 0.3

FEATURES = ("hits", "density", "weighted_density", "strongest", "near_you", "capitals", "exclamations",
            "punctuation", "disguised", "length")

_DIGITS_AS_LETTERS = str.maketrans("013457@", "oieasta")
_NO_PUNCTUATION = str.maketrans("", "", string.punctuation)
_REMEMBERED = 300_000


def plain_word(word: str) -> tuple[str, bool]:
    """A lower-case word without punctuation, and whether it was spelled in disguise."""
    bare = word.strip(string.punctuation)
    if bare.isalpha() or not any(map(str.isalpha, bare)):
        return bare, False
    undone = bare.translate(_DIGITS_AS_LETTERS).translate(_NO_PUNCTUATION)
    return undone, undone.isalpha() and len(undone) > 2


def stems(word: str) -> list[str]:
    """What of a word the lexicon may hold: its beginnings, marked by a star, and itself."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


class WordMarks(dict):
    """What each word means to the score: a weight above 0 for the lexicon's words, -1 for
    words that address the reader; 100 more for a disguised spelling."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        plain, disguised = plain_word(word)
        weight = max((self.lexicon.get(stem, 0.0) for stem in stems(plain)), default=0.0)
        if not weight and plain in SECOND_PERSON:
            weight = -1.0
        self[word] = mark = weight + 100.0 * disguised
        return mark

    def features(self, text: str | None) -> tuple[float, ...]:
        words = text.lower().split() if text else []
        if not words:
            return (0.0,) * len(FEATURES)
        if len(self) > _REMEMBERED:
            self.clear()
        n = len(words)
        marks = np.fromiter(map(self.__getitem__, words), float, n)
        disguised = marks > 50
        marks = np.where(disguised, marks - 100, marks)
        at, near = np.flatnonzero(marks > 0), 0
        if len(at):
            you = np.flatnonzero(marks < 0)
            if len(you):
                k = np.searchsorted(you, at)
                gap = np.minimum(np.abs(you[np.minimum(k, len(you) - 1)] - at), np.abs(you[np.maximum(k - 1, 0)] - at))
                near = int((gap <= NEAR).sum())
        raw = text_bytes(text)
        letters = max(len(raw), 1)
        capitals = letters - len(raw.translate(None, string.ascii_uppercase.encode()))
        marks_used = letters - len(raw.translate(None, string.punctuation.encode()))
        return (log(1 + len(at)), len(at) / n, marks[at].sum() / n, marks[at].max(initial=0.0), near / n,
                capitals / letters, text.count("!") / n, marks_used / letters, disguised.sum() / n, log(1 + n))


def text_features(text: Column, lexicon: dict[str, float]) -> Column:
    held: list[WordMarks] = []

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(WordMarks(lexicon))
        return pd.DataFrame([held[0].features(t) for t in texts], columns=FEATURES, dtype=float)

    return of(text)


def _stems_of(text: Column) -> Column:
    """A text's different stems, and a hash that near copies of the text mostly share."""

    @F.pandas_udf("sketch long, stems array<string>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.lower().split() if text else []
            ids = word_ids([w.encode("utf-8", "surrogatepass") for w in words])
            windows = window_hashes(ids, min(5, len(ids)) or 1)
            found = {stem for word in set(words) for stem in stems(plain_word(word)[0])}
            rows.append((int(windows.min().view(np.int64)) if len(windows) else 0, sorted(found)))
        return pd.DataFrame(rows, columns=["sketch", "stems"])

    return of(text)


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Stems significantly more common in toxic documents, weighted by the logarithm of the odds.

    ``training`` has ``text`` and ``toxic``. Near copies of one text count once, or every word
    of a much-copied toxic document would seem toxic. With k stems tried, a stem is taken if
    chance alone would bring up less than half such a stem among them.
    """
    rows = materialise(training.select("toxic", _stems_of(F.col("text")).alias("found"))
                       .select("toxic", "found.*").dropDuplicates(["sketch", "toxic"]), "lexicon-stems")
    total = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    weights = {word: 5.0 for word in INSULTS}
    if not total["toxic"] or total["toxic"] == total["n"]:
        return weights
    counts = materialise(
        rows.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).where(F.col("n") >= LEAST_DOCUMENTS), "stem-counts")
    base = total["toxic"] / total["n"]
    share = F.col("hits") / F.col("n")
    clean_part = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.col("n") * (share * F.log(share / base) + clean_part)
    odds = F.log((F.col("hits") + 0.5) / (total["toxic"] + 1) / (F.col("n") - F.col("hits") + 0.5)
                 * (total["n"] - total["toxic"] + 1))
    found = (counts.where(share > base).where(evidence > log(2 * counts.count() + 2))
             .select("stem", odds.alias("weight"), evidence.alias("evidence"))
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON_ROWS).collect())
    return {row["stem"]: min(row["weight"], 9.0) for row in found if row["weight"] > 1} | weights


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, held_out: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document; learn from ``labels`` (doc_id, toxic) outside the held-out fold.

    A document's fold is the CRC-32 of its id as text, modulo 4. Returns ``doc_id, held_out,
    score, predicted``: a chance from 0 to 1, and 1 if it is 0.3 or more. Null and empty texts
    are scored like any other. Without both kinds of label, every score is the share of toxic
    ones among them. Labels other than 0 and 1 are not learned from. Repeated doc_ids give a
    row each; a null doc_id is not held out. An empty table gives an empty result.
    """
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == held_out, F.lit(False))
    known = (labels.where("doc_id is not null and toxic in (0, 1)").where(~fold)
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]))
    share = min(1.0, labelled_rows / max(known.count(), 1))
    known = materialise(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1),
                        "toxicity-labels")
    texts = on_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # About ``labelled_rows`` ids, whatever the size of the collection.
    lexicon = learn_lexicon(texts.join(F.broadcast(known), "doc_id"))
    rows = materialise(texts.select("doc_id", text_features(F.col("text"), lexicon).alias("of"))
                       .select("doc_id", "of.*"), "toxicity-features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    training = materialise(vectors.join(F.broadcast(known), "doc_id")
                           .select("features", F.col("toxic").cast("double").alias("label"),
                                   (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates")),
                           "toxicity-training")
    kinds = {(r["calibrates"], r["label"]): r["count"] for r in training.groupBy("calibrates", "label").count().collect()}
    if len(kinds) < 4:
        toxic = sum(n for (_, label), n in kinds.items() if label)
        scored = rows.withColumn("score", F.lit(toxic / max(sum(kinds.values()), 1)))
    else:
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=1)
        model = trees.fit(training.where(~F.col("calibrates")))
        chance = vector_to_array("probability")[1]
        judged = lambda frame: model.transform(frame).withColumn("chance", chance).drop("prediction")
        curve = IsotonicRegression(featuresCol="chance").fit(
            judged(training.where("calibrates")).select("label", "chance"))
        # The isotonic fit has steps; a little of the trees' own chance orders what shares a step.
        scored = curve.transform(judged(vectors)).withColumn(
            "score", 0.99 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.01 * F.col("chance"))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
