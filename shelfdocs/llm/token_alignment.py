"""How the tokens of two tokenizers cover the same text, and which of them usually pair up.

Both token sequences of a document cover the same bytes. A token overlaps exactly those tokens
of the other side that begin inside it, and the one that covers its own beginning. So the
last token to begin at or before each beginning, looked up in both directions, gives all
overlaps. Where overlapping tokens end together the text can be cut on both sides: these
ends divide a document into its smallest groups of tokens that say the same.

One side is a byte-level tokenizer (a ``tokenizers`` file), the other a sentencepiece model.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfdocs.llm.tables import materialise, on_workers

#: Text that is aligned at once, in bytes; a longer document is aligned alone.
BATCH_BYTES = 1 << 20
#: Id pairs whose counts are sent to every worker; the counts of rarer pairs are joined.
MOST_SENT_PAIRS = 1_000_000

# How byte-level tokenizers cut a text before they merge bytes.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The quick encoder runs out of stack in very long white space.
_LONG_SPACE = re.compile(r"\s{5000}")


class Encoder:
    """A tokenizer as ids of a text and the bytes of each id."""

    def __init__(self, ids: Callable[[str], list[int]], spelled: dict[int, bytes]):
        self.ids = ids
        self.spelled = spelled
        self.lengths = np.zeros(max(spelled) + 1, np.int64)
        self.lengths[list(spelled)] = [len(token) for token in spelled.values()]
        self.names = np.array([str(k) for k in range(len(self.lengths))], object)


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> Encoder:
    """A byte-level tokenizer whose ids follow the order of its merges.

    Special tokens in a text are ordinary characters.
    """
    import tiktoken
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Each byte is written as a visible character: printable Latin-1 ones as themselves, the
    # others as the characters from 256 on, in order.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    if not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError(f"{path} is not a byte-level tokenizer")
    spelled = {k: bytes(map(byte_of.__getitem__, token))
               for token, k in tokenizer.get_vocab(with_added_tokens=False).items() if set(token) <= byte_of.keys()}
    quick = tiktoken.Encoding("byte-level", pat_str=_PIECES, special_tokens={},
                              mergeable_ranks={token: k for k, token in spelled.items()})

    def ids(text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return Encoder(ids, spelled)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> Encoder:
    """A sentencepiece model; it puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = {}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        spelled[k] = bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
    return Encoder(model.encode, spelled)


def _tokens(encoder: Encoder, ids: list[list[int]]) -> pd.DataFrame:
    """Tokens of several documents laid end to end, with their byte ranges."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    ends = encoder.lengths[flat].cumsum()
    return pd.DataFrame({"document": np.repeat(np.arange(len(ids)), list(map(len, ids))),
                         "start": ends - encoder.lengths[flat], "end": ends, "id": flat, "place": np.arange(len(flat))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Places ``a, b`` of all tokens that share bytes, and whether they end together."""
    keys = ["document", "start", "place"]
    left, right = a[keys].rename(columns={"place": "a"}), b[keys].rename(columns={"place": "b"})
    under_a = pd.merge_asof(left, right, on="start", by="document")
    # Tokens that begin together are in the first list already.
    under_b = pd.merge_asof(right, left, on="start", by="document", allow_exact_matches=False)
    begun = np.zeros(len(b), bool)
    begun[under_a["b"][b["start"].to_numpy()[under_a["b"]] == a["start"].to_numpy()]] = True
    found = pd.concat([under_a[["a", "b"]], under_b.loc[~begun, ["a", "b"]].astype("int64")], ignore_index=True)
    found["together"] = a["end"].to_numpy()[found["a"]] == b["end"].to_numpy()[found["b"]]
    return found


class Alignment:
    """Both token sequences of a batch of documents and how they overlap."""

    def __init__(self, texts: list[str | None], first: Encoder, second: Encoder):
        ids = []
        for text in texts:
            pair = ([], [])
            if text:
                wanted = f" {text}".encode()
                pair = first.ids(f" {text}"), second.ids(text)
                # A tokenizer that changes the text has nothing to align.
                if any(b"".join(map(side.spelled.__getitem__, found)) != wanted
                       for side, found in zip((first, second), pair)):
                    pair = ([], [])
            ids.append(pair)
        self.names = first.names, second.names
        self.a, self.b = (_tokens(side, [pair[k] for pair in ids]) for k, side in enumerate((first, second)))
        self.n_a, self.n_b = (np.array([len(pair[k]) for pair in ids], np.int64) for k in (0, 1))
        self.overlaps = overlaps(self.a, self.b)
        together = self.overlaps[self.overlaps["together"]]
        # Ends rise on both sides, so the k-th of one side belongs to the k-th of the other.
        self.a_ends, self.b_ends = np.sort(together["a"].to_numpy()), np.sort(together["b"].to_numpy())

    def groups(self) -> list[str]:
        """Each document's groups, as ``a1,a2|b1;a3|b2,b3`` with ids of both sides."""
        signs = []
        for side, names, ends, last in ((self.a, self.names[0], self.a_ends, "|"), (self.b, self.names[1], self.b_ends, ";")):
            written = (names + ",")[side["id"]]
            written[ends] = (names + last)[side["id"].to_numpy()[ends]]
            signs.append(written)
        count_a, count_b = len(self.a), len(self.b)
        group_a, group_b = (np.searchsorted(ends, np.arange(n)) for ends, n in
                            ((self.a_ends, count_a), (self.b_ends, count_b)))
        # Before a token come the other side's tokens of all groups before (a) or up to (b) its own.
        before_a, before_b = np.concatenate([[0], self.b_ends + 1])[group_a], (self.a_ends + 1)[group_b]
        line = np.empty(count_a + count_b, object)
        line[np.arange(count_a) + before_a] = signs[0]
        line[np.arange(count_b) + before_b] = signs[1]
        cuts = np.concatenate([[0], (self.n_a + self.n_b).cumsum()])
        return ["".join(line[start:end].tolist())[:-1] for start, end in zip(cuts, cuts[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Id pairs of tokens that end together, as ``a << 32 | b``, and their number by document."""
        ids_a, ids_b = self.a["id"].to_numpy()[self.a_ends], self.b["id"].to_numpy()[self.b_ends]
        counts = np.bincount(self.a["document"].to_numpy()[self.a_ends], minlength=len(self.n_a))
        return ids_a << 32 | ids_b, counts


def _alignments(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[tuple[pa.Array, Alignment]]:
    """Ids and alignment of a few documents at a time."""
    encoders = byte_level_encoder(first), piece_encoder(second)
    for batch in batches:
        texts, start, size = batch.column("text").to_pylist(), 0, 0
        for row, text in enumerate(texts):
            size += len(text or "")
            if size >= BATCH_BYTES or row == len(texts) - 1:
                yield batch.column("doc_id")[start:row + 1], Alignment(texts[start:row + 1], *encoders)
                start, size = row + 1, 0


def _rows(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    rows = on_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"


def overlapping_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """A row per pair of tokens that share bytes: ``doc_id, a_place, b_place, a_id, b_id, together``.

    Places count from 0 in each document; ``together`` says that both tokens end at one byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _alignments(batches, byte_level_path, piece_path):
            a, b = found.overlaps["a"].to_numpy(), found.overlaps["b"].to_numpy()
            document = found.a["document"].to_numpy()[a]
            before_a, before_b = (n.cumsum() - n for n in (found.n_a, found.n_b))
            yield pa.record_batch({
                "doc_id": ids.take(pa.array(document)), "a_place": a - before_a[document],
                "b_place": b - before_b[document], "a_id": found.a["id"].to_numpy()[a],
                "b_id": found.b["id"].to_numpy()[b], "together": found.overlaps["together"].to_numpy()})

    rows, kind = _rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"{kind}, a_place long, b_place long, a_id long, b_id long, together boolean")


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token groups of each document: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` spells the groups as ``a1,a2|b1;a3|b2,b3``; ``links`` has the id pair that ends
    each group, as ``a << 32 | b``. Texts that are null or empty, or that a tokenizer does not
    give back as they are, have no tokens. Every row gives one row, repeated ids included;
    other columns are not looked at. A text is aligned in one piece, so it must fit a worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _alignments(batches, byte_level_path, piece_path):
            links, counts = found.links()
            bounds = pa.array(np.concatenate([[0], counts.cumsum()]), pa.int32())
            yield pa.record_batch({"doc_id": ids, "n_a": found.n_a, "n_b": found.n_b, "n_groups": counts,
                                   "groups": pa.array(found.groups(), pa.string()),
                                   "links": pa.ListArray.from_arrays(bounds, pa.array(links, pa.int64()))})

    rows, kind = _rows(docs, id_col, text_col)
    return rows.mapInArrow(run, f"{kind}, n_a long, n_b long, n_groups long, groups string, links array<bigint>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, links, best``: how often each id pair ends a group, and whether no other pair with
    its second id does so more often. The vocabularies bound the rows of one second id."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("links"))
    same_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("links") == F.max("links").over(same_second))


def rate_links(aligned: DataFrame, most_sent: int = MOST_SENT_PAIRS) -> DataFrame:
    """How usual the links of each document are: its columns but ``links``, and ``n_links``,
    ``n_best`` (links no less frequent than any other of their second id) and ``count_sum``.

    Counts of the most frequent pairs, ``most_sent`` at most, go to every worker; the few links
    whose pair is rarer than those meet their counts in a join.
    """
    rows = materialise(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    pairs = materialise(count_pairs(rows), "token-pairs")
    grade = F.floor(F.log2("links"))
    sent, least = 0, 0
    for row in pairs.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():
        sent += row["count"]
        if sent > most_sent:
            least = row.grade + 1
            break
    usual = F.broadcast(pairs.where(grade >= least))
    links = rows.select("row", F.explode("links").alias("pair"))
    rated = links.join(usual, "pair")
    if least:
        rated = rated.union(links.join(usual, "pair", "left_anti").join(pairs.where(grade < least), "pair")
                            .select(rated.columns))
    by_row = rated.groupBy("row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"),
                                      F.sum("links").alias("count_sum"))
    return rows.drop("links").join(by_row, "row", "left").drop("row").na.fill(0, ["n_links", "n_best", "count_sum"])
