"""Token ids of a document collection as Arrow files of equal-length sequences.

Documents are tokenised in ascending doc_id order, each ended by an end id, and laid end
to end. Each file holds the ids of a range of doc_ids, cut into sequences of equal length:
a fixed-size-list column ``ids`` and one ``mask`` that is false where the last sequence is
filled up. Every record batch but a file's last has the same number of sequences, so the
place of any token follows from its offset, and a memory-mapped file is read in place.
Ids are stored in the smallest unsigned type that holds the vocabulary.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.session import fresh_work_dir

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 512
#: Distinct stretches of text whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000

_BEFORE_WORD = re.compile(r"(?= \S)")

# Byte-level vocabularies write each byte as a visible character: printable Latin-1 ones
# as themselves, the others as the characters from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class WordIds(dict):
    """Ids of stretches of text, as bytes; unknown ones are tokenised and remembered.

    A byte-level tokenizer starts a new piece at a space that a word follows, so a text's
    ids are those of the stretches between such places. A stretch of letters is one piece,
    and so is the punctuation behind it; such pieces go to the tokenizer's model directly.
    With another kind of tokenizer, texts are tokenised whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        splitter = self.tokenizer.pre_tokenizer
        self.by_stretch = (isinstance(splitter, pre_tokenizers.ByteLevel) and not splitter.add_prefix_space
                           and splitter.use_regex and self.tokenizer.normalizer is None)
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, stretch: str) -> bytes:
        head = stretch.rstrip(string.punctuation)
        if head.removeprefix(" ").isalpha():
            piece = (head.replace(" ", chr(_BYTE_SIGNS[32])) if head.isascii()
                     else head.encode().decode("latin-1").translate(_BYTE_SIGNS))
            ids = np.array([t.id for t in self.model.tokenize(piece)], self.id_type).tobytes()
            if len(head) < len(stretch):
                ids += self[stretch[len(head):]]
        else:
            found = self.tokenizer.encode(stretch, add_special_tokens=False).ids
            ids = np.array(found, self.id_type).tobytes()
        self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_stretch:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(found, self.id_type).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _BEFORE_WORD.split(text)))


@lru_cache(maxsize=1)
def word_ids_of(path: str) -> WordIds:
    return WordIds(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    local = re.match(r"(?:file:/*)?(?=/)|file:/+", uri)
    if local:
        return fs.LocalFileSystem(use_mmap=True), "/" + uri[local.end():].lstrip("/")
    # Spark's names for this scheme; Arrow knows the plain one.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Sequences of a run of ids, the last one filled up with id 0 under a false mask."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    used = pa.array(np.arange(rows * length) < len(ids))
    return pa.record_batch({"ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            "mask": pa.FixedSizeListArray.from_arrays(used, length)})


def _writer(folder: str, tokenizer_path: str, end_id: int, length: int):
    """Write a partition's documents to one file; return where each document lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = word_ids_of(tokenizer_path)
        end = np.array([end_id], words.id_type).tobytes()
        part = TaskContext.get().partitionId()
        # A task that runs twice writes two files; only the one in its returned rows counts.
        name = f"tokens-{part:05d}-{uuid.uuid4().hex}.arrow"
        where, path = open_folder(folder)
        where.create_dir(path, recursive=True)
        step = length * BATCH_SEQUENCES
        schema = _batch(np.empty(0, words.id_type), length).schema
        waiting, size, offset = [], 0, 0
        with where.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, schema) as file:
            for batch in batches:
                counts = []
                for text in batch.column("text"):
                    ids = words.encode(text.as_py()) + end
                    counts.append(len(ids) // words.id_type.itemsize)
                    waiting.append(ids)
                    size += counts[-1]
                    if size >= step:
                        run_ids = np.frombuffer(b"".join(waiting), words.id_type)
                        whole = len(run_ids) // step * step
                        for at in range(0, whole, step):
                            file.write_batch(_batch(run_ids[at:at + step], length))
                        waiting, size = [run_ids[whole:].tobytes()], len(run_ids) - whole
                starts = offset + np.cumsum([0, *counts])
                offset = int(starts[-1])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "part": pa.array([part] * len(counts), pa.int32()),
                    "file": pa.array([name] * len(counts)), "offset": pa.array(starts[:-1], pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64())})
            if size:
                file.write_batch(_batch(np.frombuffer(b"".join(waiting), words.id_type), length))

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      sequence_length: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Tokenise documents into ``folder`` and return the index of what was written.

    The index has ``doc_id, file, offset, n_tokens, start``: a document's place in its file
    and the number of ids of all documents before it. Null and empty texts have the end id
    alone. Rows with a repeated doc_id follow each other; null doc_ids come first. An empty
    table gives an empty index. ``folder`` must be one that all executors reach.
    """
    ordered = (on_workers(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    index = materialise(ordered.mapInArrow(
        _writer(folder, tokenizer_path, end_id, sequence_length),
        "doc_id long, part int, file string, offset long, n_tokens long"), "token-index")
    # One row per file: their number is that of the write tasks.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "file").select(
        "doc_id", "file", "offset", "n_tokens", (F.col("before") + F.col("offset")).alias("start"))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, folder: str, name: str):
        where, path = open_folder(folder)
        self.file = pa.ipc.open_file(where.open_input_file(f"{path}/{name}"))
        self.length = self.file.schema.field("ids").type.list_size

    def ids(self, offset: int, count: int) -> np.ndarray:
        """``count`` ids from ``offset`` on, a view of the file where one batch holds them."""
        step, parts = self.length * BATCH_SEQUENCES, []
        while count:
            number, at = divmod(offset, step)
            taken = min(count, step - at)
            parts.append(self.file.get_batch(number).column("ids").flatten().slice(at, taken).to_numpy())
            offset, count = offset + taken, count - taken
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read each indexed document's ids back and return their checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = file = None
        for batch in batches:
            sums = []
            for name, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                if name != opened:
                    opened, file = name, TokenFile(folder, name)
                sums.append(zlib.crc32(file.ids(offset, count).astype("<u4")))
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    return index.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise_and_verify(docs: DataFrame, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Write a collection's token files to the shared work folder and read them back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, path, end_id), folder)
