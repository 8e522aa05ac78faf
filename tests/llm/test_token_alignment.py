"""Alignment of two tokenizers against a byte-by-byte comparison."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfdocs.llm import token_alignment

SCHEMA = "doc_id long, text string, links string, row int"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    real = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    odd = [None, "", " ", "a", "▁", "two  spaces\n\n\tand tabs ", "<|endoftext|> is plain, so are </s> and <0x0A>",
           "ﬁgure ① naïve Straße 東京 \U0001F600\U0001F468‍\U0001F469", "é  x", "it's they'LL 1234567 ___ --- ",
           " " * 20_000 + "after very long white space", "x" * 30_000, "\0 zero", real[1], real[1]]
    return [(k, text, "clash", 1) for k, text in enumerate(real[:60] + odd)] + [(3, real[3], None, None), (None, "no id", None, 1)]


def _spelled(paths):
    tokenizer, model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def run(text):
        if not text:
            return [], []
        a = [(k, bytes(byte_of[c] for c in tokenizer.id_to_token(k)))
             for k in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k)
              else model.id_to_piece(k).replace("▁", " ").encode()) for k in model.encode(text)]
        same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b))
        return (a, b) if same else ([], [])

    return run


def _ranges(tokens):
    end, found = 0, []
    for k, token in tokens:
        found.append((end, end + len(token), k))
        end += len(token)
    return found


def test_equals_a_bytewise_comparison(spark, paths, texts):
    spelled = _spelled(paths)
    expected, pairs = [], Counter()
    for doc_id, text, *_ in texts:
        a, b = map(_ranges, spelled(text))
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(k) for s, e, k in side if start <= s and e <= end) for side in (a, b))
                          if len(a) < 5000 else None)
            start = end
        links = [(next(k for _, e, k in a if e == end), next(k for _, e, k in b if e == end)) for end in ends]
        pairs.update(links)
        expected.append((doc_id, len(a), len(b), len(ends), ";".join(groups) if None not in groups else None, links))
    highest = {}
    for (_, b), n in pairs.items():
        highest[b] = max(highest.get(b, 0), n)
    docs = spark.createDataFrame(texts, SCHEMA).repartition(3)
    aligned = token_alignment.align_tokens(docs, *paths)
    wanted = sorted(((*row, len(links), sum(pairs[p] == highest[p[1]] for p in links), sum(pairs[p] for p in links))
                     for *row, links in expected), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    for most_sent in (token_alignment.MOST_SENT_PAIRS, 100, 0):
        found = token_alignment.rate_links(aligned, most_sent).select(
            "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
        found = sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        assert len(found) == len(wanted)
        for row, right in zip(found, wanted):
            assert row == (right if right[4] is not None else (*right[:4], row[4], *right[5:]))


def test_overlaps_share_bytes(spark, paths, texts):
    draw = random.Random(1)
    chosen = draw.sample([t for t in texts if t[1] and len(t[1]) < 1500], 25)
    chosen = [(k, *t[1:]) for k, t in enumerate(chosen)]
    spelled, expected = _spelled(paths), set()
    for doc_id, text, *_ in chosen:
        a, b = map(_ranges, spelled(text))
        expected |= {(doc_id, i, j, x[2], y[2], x[1] == y[1]) for i, x in enumerate(a) for j, y in enumerate(b)
                     if x[0] < y[1] and y[0] < x[1]}
    found = token_alignment.overlapping_tokens(spark.createDataFrame(chosen, SCHEMA), *paths).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_empty_table(spark, paths):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths)
    assert token_alignment.rate_links(aligned).count() == 0
