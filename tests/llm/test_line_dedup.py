"""Common lines against a plain count, through filters and through the join, and after changes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfdocs.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string, common int"


def _key(line):
    return line.strip(" \t\n\r\v\f").translate({k: k + 32 for k in range(65, 91)})


def _expected(rows, least, counted=None, chars=1):
    counts = Counter(k for _, text, *_ in counted or rows for k in {_key(x) for x in (text or "").split("\n")})
    found = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < chars or counts[_key(x)] < least]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts whose lines repeat more or less often."""
    draw = random.Random(3)
    line = lambda: draw.choice(["{}", " {}\t", "\v{} \r"]).format(
        draw.choice(["Line", "LINE", "line"]) + f" {int(draw.paretovariate(0.5)) % 5000} é")
    rows = [(k, "\n".join(line() for _ in range(draw.randrange(1, 30))), "x", 1) for k in range(400)]
    return rows + [(500, None, None, None), (501, "", "x", None), (502, "\n\n", "x", 1), (3, rows[3][1], "x", 1),
                   (503, "line 1 é\n" * 50_000 + "É", "x", 1), (None, "ÉTÉ \nété \n\U0001F600", "x", 1)]


def test_equals_a_plain_count(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA).repartition(5)
    for least, chars in ((10, 1), (2, 7)):
        index = line_dedup.index_lines(docs, least, chars)
        assert _rows(line_dedup.drop_common_lines(docs, index)) == _expected(texts, least, chars=chars)
        by_join = line_dedup.drop_common_lines(docs, index, most_filter_bytes=0)
        assert _rows(by_join) == _expected(texts, least, chars=chars)


def test_documents_come_and_go(spark, texts):
    docs = lambda rows: spark.createDataFrame(rows, SCHEMA)
    first, later, gone = texts[:150], texts[150:], texts[20:120]
    index = line_dedup.change_documents(line_dedup.index_lines(docs(first), 5), docs(later), docs(gone))
    left = texts[:20] + texts[120:]
    assert _rows(index.counts) == _rows(line_dedup.count_lines(docs(left)))
    assert _rows(line_dedup.drop_common_lines(docs(left), index)) == _expected(left, 5)
    # Taking everything out again leaves nothing behind.
    emptied = line_dedup.change_documents(index, removed=docs(left))
    assert emptied.counts.isEmpty()
    assert emptied.filters.where(F.hex("slots").rlike("[1-9A-F]")).isEmpty()


def test_filters_grow_when_full_and_mistakes_are_set_aside(spark):
    few = spark.createDataFrame([(k, f"a{k}") for k in range(20)] * 2, "doc_id long, text string")
    many = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("b"), F.col("id") % 20_000).alias("text"))
    index = line_dedup.change_documents(line_dedup.index_lines(few, 2), many)
    common = line_dedup.load_common_lines(index)
    assert common.slots.size > 20_020
    rare = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("c"), "id").alias("text"))
    index = line_dedup.change_documents(index, rare)
    assert len(line_dedup.load_common_lines(index).mistaken) > 0
    assert line_dedup.drop_common_lines(rare, index).where("n_dropped > 0").isEmpty()
    assert line_dedup.drop_common_lines(many, index).where("n_dropped = 0").isEmpty()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_common_lines(empty, line_dedup.index_lines(empty)).count() == 0
