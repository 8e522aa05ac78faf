"""Lines that many documents share, dropped everywhere, kept current as documents come and go.

An exact table counts in how many documents each line occurs. Documents that arrive add to it,
documents that are deleted subtract from it, so nothing is ever counted for good. Lines found
in enough documents are also held in cuckoo filters, one per shard of lines: small tables of
fingerprints that, unlike Bloom filters, can forget a line once it is no longer common. They
are small enough to go to every worker, so documents are cleaned where they lie, without
moving their text.

A filter may take a rare line for a common one. The exact table knows every counted line, so
those few are found beforehand and set aside: for counted documents the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.llm.words import LOWER

#: Common lines per shard, which one task puts into one filter.
SHARD_LINES = 500_000
#: Largest size of all filters together that is sent to workers; beyond it a join takes over.
MOST_FILTER_BYTES = 64 << 20
SLOTS = 4
_MOST_MOVES = 500
_LINE = "high long, low long"


class LineIndex(NamedTuple):
    """Counted lines: what is needed to clean documents and to follow changes of them."""

    counts: DataFrame
    """``high, low, documents``: a line's 128-bit hash and the number of documents with it."""
    filters: DataFrame
    """``shard, slots, complete``: the filter of each shard's common lines."""
    least_documents: int
    least_chars: int


def line_hashes(lines: list[bytes], least_chars: int) -> np.ndarray:
    """128-bit hash of each line, as two unsigned halves; zeros for lines too short to count.

    White space around a line and the case of A to Z make no difference.
    """
    keys = [line.strip().translate(LOWER) for line in lines]
    nothing = bytes(16)
    digests = [xxhash.xxh3_128_digest(k) if len(k.decode("utf-8", "replace")) >= least_chars else nothing
               for k in keys]
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _distinct_lines(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.unique(line_hashes(text.split(b"\n"), least_chars), axis=0)
                      for text in _texts(batch.column("text"))]
            found = np.concatenate([np.empty((0, 2), np.uint64), *hashes])
            found = found[found.any(axis=1)].view("<i8")
            yield pa.record_batch({"high": found[:, 0].copy(), "low": found[:, 1].copy()})

    return run


def count_lines(docs: DataFrame, least_chars: int = 1, text_col: str = "text") -> DataFrame:
    """``high, low, documents``: in how many rows of ``docs`` each line occurs."""
    lines = on_workers(docs).select(F.col(text_col).alias("text")).mapInArrow(_distinct_lines(least_chars), _LINE)
    return lines.groupBy("high", "low").agg(F.count("*").alias("documents"))


# --- the filters -------------------------------------------------------------------------

def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A line's fingerprint, never 0, and its two buckets; each follows from the other one."""
    prints = hashes[:, 1] % np.uint64(0xFFFF) + np.uint64(1)
    first = hashes[:, 0] & np.uint64(buckets - 1)
    return prints, first, first ^ _step(prints, buckets)


def _step(prints, buckets: int):
    return (prints * 0x9E3779B1 >> 8) & (buckets - 1)


def _insert(slots: list[int], fingerprint: int, bucket: int) -> bool:
    """Put a fingerprint into one of its buckets, moving others to theirs; False if full."""
    buckets = len(slots) // SLOTS
    for move in range(_MOST_MOVES):
        for candidate in (bucket, bucket ^ _step(fingerprint, buckets)):
            for at in range(candidate * SLOTS, candidate * SLOTS + SLOTS):
                if not slots[at]:
                    slots[at] = fingerprint
                    return True
        at = bucket * SLOTS + move % SLOTS
        fingerprint, slots[at] = slots[at], fingerprint
        bucket ^= _step(fingerprint, buckets)
    return False


def _delete(slots: list[int], fingerprint: int, bucket: int) -> None:
    for candidate in (bucket, bucket ^ _step(fingerprint, len(slots) // SLOTS)):
        for at in range(candidate * SLOTS, candidate * SLOTS + SLOTS):
            if slots[at] == fingerprint:
                slots[at] = 0
                return


def _change_filter(filters: pa.Table, changes: pa.Table) -> pa.Table:
    """A shard's filter after lines became common or ceased to be."""
    shard = filters["shard"][0].as_py()
    slots = np.frombuffer(filters["slots"][0].as_py(), "<u2").tolist()
    hashes = np.stack([changes["high"].to_numpy(), changes["low"].to_numpy()], axis=1).view(np.uint64)
    prints, buckets, _ = (part.tolist() for part in _places(hashes, len(slots) // SLOTS))
    complete, common = True, changes["common"].to_pylist()
    for wanted in (False, True):
        for is_common, fingerprint, bucket in zip(common, prints, buckets):
            if is_common is wanted:
                if not is_common:
                    _delete(slots, fingerprint, bucket)
                elif complete:
                    complete = _insert(slots, fingerprint, bucket)
    return pa.table({"shard": pa.array([shard], pa.int32()), "complete": [complete],
                     "slots": pa.array([np.array(slots, "<u2").tobytes()], pa.binary())})


def _shard_of(shards: int) -> Column:
    return F.pmod(F.shiftrightunsigned("low", 20), F.lit(shards)).cast("int").alias("shard")


def _apply_changes(filters: DataFrame, shards: int, changes: DataFrame) -> DataFrame:
    """``changes`` has ``high, low, common``: whether the line is common from now on."""
    changes = changes.select(_shard_of(shards), "high", "low", "common")
    changed = on_workers(filters).groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(
        _change_filter, "shard int, complete boolean, slots binary")
    return materialise(changed, "line-filters")


def build_filters(counts: DataFrame, least_documents: int) -> DataFrame:
    """Filters of all lines that ``least_documents`` or more have, filled to 3/4 at most."""
    common = counts.where(F.col("documents") >= least_documents).withColumn("common", F.lit(True))
    lines = common.count()
    shards = -(-lines // SHARD_LINES) or 1
    # Shards get about equally many lines; a few hundred more allow for chance.
    buckets = 1 << ((lines // shards + lines // shards // 20 + 200) * 4 // 3 // SLOTS).bit_length()
    while True:
        empty = counts.sparkSession.range(shards).select(
            F.col("id").cast("int").alias("shard"), F.lit(bytes(2 * SLOTS * buckets)).alias("slots"))
        filters = _apply_changes(empty, shards, common)
        if filters.where("not complete").isEmpty():
            return filters
        buckets *= 2


class CommonLines:
    """All filters side by side, and the rare lines that they would take for common ones."""

    def __init__(self, filters: list[bytes]):
        self.slots = np.stack([np.frombuffer(f, "<u2").reshape(-1, SLOTS) for f in filters])
        self.mistaken = np.empty(0, "<u8,<u8")

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        shard = (hashes[:, 1] >> np.uint64(20)).astype(np.int64)
        # Spark's shard number is that of an unsigned value below 2**44, like this one.
        shard %= len(self.slots)
        prints, first, second = _places(hashes, self.slots.shape[1])
        wanted = prints[:, None].astype(np.uint16)
        return ((self.slots[shard, first] == wanted) | (self.slots[shard, second] == wanted)).any(axis=1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = self.maybe(hashes) & hashes.any(axis=1)
        at = np.flatnonzero(found)
        if len(at) and len(self.mistaken):
            found[at] = ~np.isin(np.ascontiguousarray(hashes[at]).view("<u8,<u8").ravel(), self.mistaken)
        return found


def load_common_lines(index: LineIndex, most_bytes: int = MOST_FILTER_BYTES) -> CommonLines | None:
    """The index's filters for use in workers, or None where they exceed ``most_bytes``."""
    size = index.filters.agg(F.sum(F.octet_length("slots"))).first()[0]
    if size > most_bytes:
        return None
    common = CommonLines([row.slots for row in index.filters.orderBy("shard").select("slots").toLocalIterator()])
    sent = index.filters.sparkSession.sparkContext.broadcast(common)

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([batch.column(c).to_numpy() for c in ("high", "low")], axis=1).view(np.uint64)
            yield batch.filter(pa.array(sent.value.maybe(hashes)))

    rare = index.counts.where(F.col("documents") < index.least_documents).select("high", "low")
    # About one rare line in 8,000 is mistaken.
    found = materialise(rare.mapInArrow(mistaken, _LINE), "mistaken-lines")
    if size + 16 * found.count() > most_bytes:
        return None
    table = found.toArrow()
    pairs = np.stack([table["high"].to_numpy(), table["low"].to_numpy()], axis=1).view("<u8")
    common.mistaken = np.ascontiguousarray(pairs).view("<u8,<u8").ravel()
    return common


# --- building, changing and using an index -------------------------------------------------

def index_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1,
                text_col: str = "text") -> LineIndex:
    """Count the lines of a collection; each row is a document, repeated rows included."""
    counts = materialise(count_lines(docs, least_chars, text_col), "line-counts")
    return LineIndex(counts, build_filters(counts, least_documents), least_documents, least_chars)


def change_documents(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None,
                     text_col: str = "text") -> LineIndex:
    """The index after documents came in and others were deleted.

    Equals an index of the collection as it is then. Only counts of lines are moved; the
    documents that stay are not read. ``removed`` must hold rows that were counted before.
    """
    nothing = F.lit(0).cast("long")
    parts = index.counts.select("high", "low", F.col("documents").alias("before"), nothing.alias("change"))
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            parts = parts.unionByName(count_lines(docs, index.least_chars, text_col).select(
                "high", "low", nothing.alias("before"), (F.col("documents") * sign).alias("change")))
    merged = materialise(parts.groupBy("high", "low").agg(
        F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("documents")), "line-counts")
    counts = merged.where("documents > 0").select("high", "low", "documents")
    common = F.col("documents") >= index.least_documents
    changes = (merged.where(common != (F.col("before") >= index.least_documents))
               .select("high", "low", common.alias("common")))
    filters = _apply_changes(index.filters.drop("complete"), index.filters.count(), changes)
    if not filters.where("not complete").isEmpty():
        filters = build_filters(counts, index.least_documents)
    return index._replace(counts=counts, filters=filters)


def _cleaner(least_chars: int, common: Broadcast | None):
    """Drop common lines; without filters, a document's common lines stand in its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            listed = None if common else batch.column("common").to_pylist()
            for row, text in enumerate(_texts(batch.column("text"))):
                lines = text.split(b"\n")
                hashes = line_hashes(lines, least_chars)
                if common:
                    drop = common.value.has(hashes)
                else:
                    known = {(k["high"], k["low"]) for k in listed[row] or ()}
                    drop = np.array([tuple(h) in known for h in hashes.view("<i8").tolist()])
                counts.append(len(lines))
                dropped.append(int(drop.sum()))
                texts.append(b"\n".join([line for line, gone in zip(lines, drop.tolist()) if not gone])
                             if dropped[-1] else text)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    return run


def drop_common_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text",
                      most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """Documents without the lines that many have: ``doc_id, text, n_lines, n_dropped``.

    ``docs`` are documents of the indexed collection. A null or empty text has one empty
    line and comes back empty; empty lines are never dropped. A text whose lines all go
    is empty too. Every row gives one row, repeated ids included; other columns are not
    looked at. A text is cleaned in one piece, so it must fit a worker's memory.
    """
    rows = on_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    common = load_common_lines(index, most_filter_bytes)
    if common:
        sent = docs.sparkSession.sparkContext.broadcast(common)
        return rows.mapInArrow(_cleaner(index.least_chars, sent), schema)
    # Too many common lines for a worker's memory: join each document's lines with them.
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "line-texts")
    least_chars = index.least_chars

    def lines_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), _texts(batch.column("text"))):
                found = np.unique(line_hashes(text.split(b"\n"), least_chars), axis=0).view("<i8")
                yield pa.record_batch({"row": np.full(len(found), row), "high": found[:, 0].copy(),
                                       "low": found[:, 1].copy()})

    repeated = index.counts.where(F.col("documents") >= index.least_documents).select("high", "low")
    known = (rows.select("row", "text").mapInArrow(lines_of_rows, f"row long, {_LINE}").join(repeated, ["high", "low"])
             .groupBy("row").agg(F.collect_list(F.struct("high", "low")).alias("common")))
    return rows.join(known, "row", "left").select("doc_id", "text", "common").mapInArrow(
        _cleaner(least_chars, None), schema)
