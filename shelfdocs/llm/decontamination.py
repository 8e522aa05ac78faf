"""Find benchmark items in documents, allowing for a number of changed words.

An item of n words may differ in a share of them: its error budget. Cut into one piece more
than the budget, at least one piece survives any such change unaltered. So exact hits of
pieces give every candidate place, and only those are verified, with Myers' bit-parallel
edit distance over words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.tables import on_workers, unused
from shelfdocs.llm.words import plain_words, window_hashes, word_ids

#: Share of an item's words that may be changed, missing or added.
ERROR_RATE = 0.15
#: Items shorter than this have no error budget: they must occur word for word.
LEAST_WORDS = 8
#: Items held in memory at a time; larger benchmarks are matched block by block.
BLOCK_ITEMS = 20_000

HIT = "item_id long, distance int, item_words int, first_word int"


@dataclass
class ItemIndex:
    """Benchmark items with the hashes of their pieces, by piece length."""

    ids: list[int] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    budgets: list[int] = field(default_factory=list)
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[int, str | None]], error_rate: float) -> ItemIndex:
        index, found = cls(), {}
        for item_id, text in items:
            words = word_ids(plain_words(text))
            if not len(words):
                continue
            budget = int(error_rate * len(words)) if len(words) >= LEAST_WORDS else 0
            edges = [len(words) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                found.setdefault(b - a, []).append((window_hashes(words[a:b], b - a)[0], len(index.ids), a))
            index.ids.append(item_id)
            index.words.append(words)
            index.budgets.append(budget)
        for length, rows in found.items():
            rows.sort()
            hashes, numbers, offsets = zip(*rows)
            index.pieces[length] = (np.array(hashes, np.uint64), np.array(numbers), np.array(offsets))
        return index

    def hits(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """The best match of each item found in a text: item, distance, item words, place."""
        words = word_ids(plain_words(text))
        places: dict[int, list[int]] = {}
        for length, (hashes, numbers, offsets) in self.pieces.items():
            windows = window_hashes(words, length)
            if not len(windows):
                continue
            first = np.searchsorted(hashes, windows)
            for at in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == windows):
                k = first[at]
                while k < len(hashes) and hashes[k] == windows[at]:
                    places.setdefault(int(numbers[k]), []).append(int(at - offsets[k]))
                    k += 1
        found = []
        for number, starts in places.items():
            item, budget, best = self.words[number], self.budgets[number], None
            checked = -1
            for start in sorted(set(starts)):
                low, high = max(0, start - budget), start + len(item) + budget
                if high <= checked:
                    continue
                distance, end = edit_distance_within(item, words[low:high])
                # The next place starts a window of its own, unless this one holds it.
                checked = high
                if distance <= budget and (best is None or distance < best[0]):
                    best = (distance, max(0, low + end - len(item)))
            if best:
                found.append((self.ids[number], best[0], len(item), best[1]))
        return found


def edit_distance_within(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of a pattern to any stretch of a text, and where that one ends.

    Myers' algorithm: the column of the distance table is held as bits of vertical
    differences, so a word of the text takes a few operations on whole numbers.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(pattern.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = every, 0, len(pattern)
    best, end = score, 0
    for k, word in enumerate(text.tolist()):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & every
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        up = right_down | ~(diagonal | right_up) & every
        down = right_up & diagonal
        if score < best:
            best, end = score, k + 1
    return best, end


def benchmark_hits(text: Column, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> Column:
    """An array of the benchmark items in a text, one entry per item with its best match.

    ``benchmark`` (item_id, text) is read in blocks of bounded size. Items without a word
    match nothing; repeated items give an entry each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = items.where(block == number).orderBy("item_id", "text").collect()
        found.append(_hits_of([tuple(r) for r in rows], error_rate)(text))
    return F.concat(*found)


def _hits_of(items: list[tuple[int, str | None]], error_rate: float):
    held: list[ItemIndex] = []

    @F.pandas_udf(f"array<struct<{HIT.replace(' ', ':').replace(',:', ',')}>>")
    def hits(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(ItemIndex.of(items, error_rate))
        names = ("item_id", "distance", "item_words", "first_word")
        return pd.Series([[dict(zip(names, hit)) for hit in held[0].hits(text)] for text in texts], dtype=object)

    return hits


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents.

    Returns ``doc_id, item_id, distance, item_words, first_word`` for each document and item
    found in it: the number of changed words and the place of the best match. Words are
    compared in lower case without punctuation. Null and empty texts hold nothing; repeated
    rows give repeated results; an empty benchmark or table gives an empty result.
    """
    return (on_workers(docs).select(F.col(id_col).alias("doc_id"),
                        F.explode(benchmark_hits(F.col(text_col), benchmark, error_rate)).alias("hit"))
            .select("doc_id", "hit.*"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                        text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, in place, without a join."""
    hits = unused(docs, "benchmark_hits")
    return (on_workers(docs).withColumn(hits, benchmark_hits(F.col(text_col), benchmark, error_rate))
            .where(F.size(hits) == 0).select(*docs.columns))
