"""What operators on repeated passages share: seeds of texts, pieces of texts, and spans.

Equal texts are one text here, known by a 64-bit hash, its digest. A seed is a run of words
chosen by content: of every ``window`` consecutive runs the one with the smallest hash. So
two texts that share ``window + length - 1`` words share a seed within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.llm.words import text_bytes, window_hashes, word_ids


def seeds(ids: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a text's seeds."""
    hashes = window_hashes(ids, length)
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    # The first of equal hashes: the choice depends on the window alone, so equal windows hold equal seeds.
    places, covered = np.arange(len(hashes)), 1
    while covered < window:
        step = min(covered, window - covered)
        left, right = places[:-step], places[step:]
        places = np.where(hashes[right] < hashes[left], right, left)
        covered += step
    places = places[np.r_[True, places[1:] != places[:-1]]]
    return hashes[places].view(np.int64), places.astype(np.int32)


def sketched(docs: DataFrame, length: int, window: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's digest, number of words, and seeds (``keys`` and ``places``)."""

    @F.pandas_udf("n_words int, keys array<long>, places array<int>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = word_ids(text_bytes(text).split())
            rows.append((len(ids), *seeds(ids, length, window)))
        return pd.DataFrame(rows, columns=["n_words", "keys", "places"])

    return materialise(
        on_workers(docs).select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"),
                                of(F.col(text_col)).alias("of")).select("doc_id", "digest", "of.*"), "seeds")


def shared_seeds(sketches: DataFrame) -> DataFrame:
    """Seeds that occur more than once: ``key, digest, place``, the smallest and largest digest
    that has the key, how often documents have it (``n``), and how many documents have the text
    (``copies``). Rows of very common keys are not gathered by key."""
    every = sketches.select("digest", F.explode(F.arrays_zip("keys", "places")).alias("seed")).select(
        F.col("seed.keys").alias("key"), "digest", F.col("seed.places").alias("place"))
    # Has all keys with over a thousandth of all rows, a thousand keys at most.
    common = F.broadcast(every.freqItems(["key"], 0.001).select(F.explode("key_freqItems").alias("key")))
    of_key = {"least": F.min("digest"), "most": F.max("digest"), "n": F.count("*"),
              "early": F.min("place"), "late": F.max("place")}
    by_key = Window.partitionBy("key")
    others = every.join(common, "key", "left_anti").select("*", *(of.over(by_key).alias(c) for c, of in of_key.items()))
    most_common = every.join(common, "key")
    most_common = most_common.join(
        F.broadcast(most_common.groupBy("key").agg(*(of.alias(c) for c, of in of_key.items()))), "key")
    distinct = lambda rows: rows.where("least <> most or early <> late").groupBy(
        "key", "digest", "place", "least", "most", "n").agg(F.count("*").alias("copies"))
    return distinct(others).unionByName(distinct(most_common))


def word_pieces(docs: DataFrame, wanted: DataFrame, text_col: str) -> DataFrame:
    """Pieces of texts as word hashes of four bytes each.

    ``wanted`` has different rows of ``digest, place, before, after``, and may have further columns,
    which are kept. Adds ``left``, up to
    ``before`` words before the place in reverse order, and ``right``, up to ``after`` words
    from it on. Texts are moved once, however many pieces of them are wanted.
    """
    kept = [field for field in wanted.schema if field.name != "digest"]
    by_text = wanted.groupBy("digest").agg(F.collect_list(F.struct(*(field.name for field in kept))).alias("wanted"))
    texts = (on_workers(docs).select(F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
             .dropDuplicates(["digest"]).join(by_text, "digest"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text, wanted_ in zip(*(batch.column(c) for c in ("digest", "text", "wanted"))):
                words = (word_ids(text_bytes(text.as_py()).split()) >> np.uint64(32)).astype(">u4")
                rows = pa.Table.from_struct_array(wanted_.values)
                for at in range(0, rows.num_rows, 5000):
                    part = rows.slice(at, 5000).combine_chunks()
                    places, before, after = (part[c].to_pylist() for c in ("place", "before", "after"))
                    yield pa.record_batch({
                        "digest": pa.array([digest.as_py()] * len(places), pa.int64()),
                        **{c: part[c].chunk(0) for c in part.column_names},
                        "left": pa.array([words[max(0, p - b):p][::-1].tobytes() for p, b in zip(places, before)], pa.binary()),
                        "right": pa.array([words[p:p + a].tobytes() for p, a in zip(places, after)], pa.binary())})

    columns = "".join(f"{field.name} {field.dataType.simpleString()}, " for field in kept)
    return texts.select("digest", "text", "wanted").mapInArrow(cut, f"digest long, {columns}left binary, right binary")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Join overlapping spans of each text (``digest, start, end``)."""
    order = Window.partitionBy("digest").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.distinct().withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(order)).groupBy("digest", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("passage"))


def spans_of_documents(sketches: DataFrame, spans: DataFrame, least: int) -> DataFrame:
    """Join overlapping spans (digest, start, end) and give them to each document with the text.

    A text that several documents have is a repeated passage as a whole. Returns ``doc_id,
    first_word, n_words``, a row for each passage of at least ``least`` words.
    """
    joined = joined_spans(spans).select("digest", F.col("start").alias("first_word"),
                                        (F.col("end") - F.col("start")).alias("n_words"))
    texts = sketches.groupBy("digest").agg(F.count("*").alias("copies"), F.max("n_words").alias("length"))
    whole = texts.where("copies > 1").select("digest", F.lit(0).alias("first_word"), F.col("length").alias("n_words"))
    parts = joined.join(texts.where("copies > 1"), "digest", "left_anti")
    return (sketches.select("doc_id", "digest").join(whole.union(parts).where(F.col("n_words") >= least), "digest")
            .select("doc_id", "first_word", "n_words"))


def common_prefix(left: list[bytes], right: list[bytes], most: int) -> np.ndarray:
    """Equal words at the start of each pair of pieces, of ``most`` words at most."""
    def table(pieces: list[bytes], filler: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(p.ljust(4 * most, filler) for p in pieces), "<u4").reshape(-1, most)

    return np.logical_and.accumulate(table(left, b"\x00") == table(right, b"\xff"), axis=1).sum(1)
