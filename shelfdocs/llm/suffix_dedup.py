"""Repeated passages by a sparse suffix array.

A seed is a run of words chosen by content, at least one in any ``least`` consecutive words, and
the same one in equal runs. Only suffixes of texts that begin with a seed found elsewhere
are kept. They are sorted by range, so that each stands beside the one it agrees with
longest, neighbours are compared, and their match is extended to both sides of the seed.

Sorted by the words after the seed, a suffix's neighbour shows how far any match goes on to the
right; sorted again by the words before it, how far to the left. Mostly one neighbour reaches
both. Where none does, a third text may still share a passage in between, so
the runs of ``least`` words around these seeds are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfdocs.llm.passages import common_prefix, shared_seeds, sketched, spans_of_documents, word_pieces
from shelfdocs.llm.tables import materialise

#: A seed's place in a text, its hash, and the words before it (backwards) and after it.
SUFFIX = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("place", pa.int32()),
                    ("before", pa.binary()), ("after", pa.binary())])


def _with_next(most: int):
    """Compare each suffix of a sorted partition with the next one that has the same seed.

    Yields how many words they share on each side (``left`` and ``right``, at most ``most``), once
    for either suffix. The partition's first and last suffix are also yielded themselves.
    """

    def compared(rows: pa.Table) -> pa.RecordBatch:
        key, digest, place = (rows[c].to_numpy() for c in ("key", "digest", "place"))
        at = np.flatnonzero(key[1:] == key[:-1])
        left, right = (common_prefix(rows[c].take(at).to_pylist(), rows[c].take(at + 1).to_pylist(), most)
                       for c in ("before", "after"))
        both = np.r_[at, at + 1]
        return pa.record_batch({
            "suffix": pa.nulls(len(both), pa.struct(SUFFIX)), "digest": pa.array(digest[both]),
            "place": pa.array(place[both]), "left": pa.array(np.r_[left, left].astype(np.int32)),
            "right": pa.array(np.r_[right, right].astype(np.int32))})

    def border(row: pa.Table) -> pa.RecordBatch:
        none = pa.nulls(1, pa.int32())
        return pa.record_batch({"suffix": pa.array(row.to_pylist(), pa.struct(SUFFIX)), "digest": none.cast(pa.int64()),
                                "place": none, "left": none, "right": none})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).select(SUFFIX.names).cast(SUFFIX)
            if last is None:
                yield border(rows.slice(0, 1))
            else:
                rows = pa.concat_tables([last, rows])
            yield compared(rows)
            last = rows.slice(rows.num_rows - 1)
        if last is not None:
            yield border(last)

    return run


def _neighbours(suffixes: DataFrame, order: list[str], most: int) -> DataFrame:
    """What each suffix shares with its neighbours in an order, ``digest, place, left, right``."""
    schema = ("suffix struct<key:long,digest:long,place:int,before:binary,after:binary>, "
              "digest long, place int, left int, right int")
    found = materialise(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_with_next(most), schema), "suffix-neighbours")
    # Neighbours in different partitions: two suffixes for each partition, compared in one task.
    borders = found.where("suffix is not null").select("suffix.*").coalesce(1).sortWithinPartitions(*order)
    return found.union(borders.mapInArrow(_with_next(most), schema)).where("suffix is null").drop("suffix")


def repeated_passages(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``least`` words that occur word for word more than once.

    Returns ``doc_id, first_word, n_words`` for each; overlapping ones are joined. Repeats within
    one document count. Null, empty and shorter texts have none; very long ones are searched
    whole. A repeated row is a copy of its document. Other columns are not looked at, whatever
    their names. An empty table gives an empty result.
    """
    length = least // 2
    beside = least - length
    sketches = sketched(docs, length, beside + 1, id_col, text_col)
    places = shared_seeds(sketches).select("digest", "place", F.lit(beside).alias("before"),
                                           F.lit(least).alias("after")).distinct()
    suffixes = materialise(word_pieces(docs, places, text_col).select(
        F.xxhash64(F.substring("right", 1, 4 * length)).alias("key"), "digest", "place",
        F.col("left").alias("before"), F.substring("right", 4 * length + 1, 4 * beside).alias("after")), "suffixes")
    matches = materialise(
        _neighbours(suffixes, ["key", "after", "before", "digest", "place"], beside)
        .union(_neighbours(suffixes, ["key", "before", "after", "digest", "place"], beside)).distinct(), "suffix-matches")
    spans = matches.where(F.col("left") + F.col("right") >= beside).select(
        "digest", (F.col("place") - F.col("left")).alias("start"),
        (F.col("place") + length + F.col("right")).alias("end"))

    reach = matches.groupBy("digest", "place").agg(
        F.max("left").alias("left"), F.max("right").alias("right"),
        F.max(F.col("left") + F.col("right")).alias("found")).where(F.col("left") + F.col("right") >= beside)
    reach = materialise(suffixes.join(reach, ["digest", "place"]), "suffix-reach")
    unsettled = reach.where(F.col("found") < F.col("left") + F.col("right")).select("key").distinct()
    runs = reach.join(unsettled, "key", "left_semi").select(
        "key", "digest", "place", "before", "after",
        F.explode(F.sequence(beside - F.col("right"), F.col("left"))).alias("back")).select(
        F.xxhash64("key", "back", F.expr("substring(before, 1, 4 * back)"),
                   F.expr(f"substring(after, 1, 4 * ({beside} - back))")).alias("run"),
        "digest", (F.col("place") - F.col("back")).alias("start"))
    repeated = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    between = runs.join(repeated, "run").select("digest", "start", (F.col("start") + least).alias("end"))
    return spans_of_documents(sketches, materialise(spans.union(between).distinct(), "repeated-spans"), least)
