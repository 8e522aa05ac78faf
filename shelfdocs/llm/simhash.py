"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the text's shingle hashes have it set.
Two fingerprints are linked if they differ in few bits. Cut into ``max_distance // 2 + 1``
segments, linked fingerprints have one segment that differs in at most one bit. Every
fingerprint is indexed under each segment with each one of its bits left out, so linked
fingerprints meet under at least one equal key and are compared in full there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.components import connected_components
from shelfdocs.llm.tables import materialise, on_workers, unused
from shelfdocs.llm.words import LOWER, text_bytes

SHINGLE_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text_bytes(text).translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SHINGLE_SEED) for s, e in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the 64 bits."""
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(print_: Column, max_distance: int) -> Column:
    """One key per bit: the bit's number, and its segment with that bit cleared."""
    keys = []
    for first, width in _segments(max_distance // 2 + 1):
        segment = F.shiftrightunsigned(print_, first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        for bit in range(width):
            keys.append(F.struct(F.lit(first + bit).cast("byte").alias("bit"),
                                 segment.bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1)).alias("rest")))
    return F.array(*keys)


def link_group(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one key which are connected within it.

    Starting from each fingerprint not reached yet, everything near it is reached, then
    everything near those. Each fingerprint is reached once, so a group of n gives fewer
    than n links, however many of its pairs are near.
    """
    a, b = [], []
    waiting = np.arange(len(prints))
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        root = queue[0]
        while queue and len(waiting):
            near = np.bitwise_count(prints[waiting] ^ prints[queue.pop()]) <= max_distance
            if near.any():
                reached, waiting = waiting[near], waiting[~near]
                queue.extend(reached)
                a.append(reached)
                b.append(np.full(len(reached), root))
    empty = np.empty(0, np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (empty, empty)


def _links(max_distance: int):
    """Compare the fingerprints under equal keys of a partition sorted by key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            same = (kept["bit"].to_numpy() == kept["bit"].iloc[-1]) & (kept["rest"].to_numpy() == kept["rest"].iloc[-1])
            whole = len(kept) - int(same.sum())
            if whole:
                yield within(kept.iloc[:whole])
                kept = kept.iloc[whole:]
        if kept is not None:
            yield within(kept)

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        bit, rest = rows["bit"].to_numpy(), rows["rest"].to_numpy()
        prints, nodes = rows["print"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])])
        sizes = np.diff(np.r_[starts, len(rows)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_distance]
        a, b = [nodes[two]], [nodes[two + 1]]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            left, right = link_group(prints[at:at + size], max_distance)
            a.append(nodes[at:at + size][left])
            b.append(nodes[at:at + size][right])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint, component_id``: 16 hexadecimal digits, and the smallest
    doc_id reachable. Null texts and texts without words share fingerprint zero. Equal
    fingerprints are one node of the graph, so exact copies add no comparisons. A repeated
    doc_id gives a row for each occurrence; a null doc_id takes part with a null component
    unless a document with an id is linked to it by an equal fingerprint. An empty table
    gives an empty result.
    """
    printed = materialise(on_workers(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                                      fingerprints(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("node"))
    keys = (nodes.where("node is not null")
            .select("node", "print", F.explode(_variants(F.col("print"), max_distance)).alias("key"))
            .select("key.bit", "key.rest", "print", "node")
            .repartition("bit", "rest").sortWithinPartitions("bit", "rest", "print"))
    found = connected_components(keys.mapInPandas(_links(max_distance), "a long, b long"))
    grouped = (nodes.join(found, "node", "left")
               .select("print", F.coalesce("component", "node").alias("component_id")))
    return printed.join(grouped, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document that names its group, and one row where that row is repeated.

    Rows without a doc_id cannot be named as a copy and stay.
    """
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    unnamed = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    digest, row = unused(docs, "text_digest"), unused(docs, "unnamed_row")
    return (docs.join(copies, id_col, "left_anti")
            .withColumn(digest, F.xxhash64(text_col)).withColumn(row, unnamed)
            .dropDuplicates([id_col, digest, row]).select(*docs.columns))
