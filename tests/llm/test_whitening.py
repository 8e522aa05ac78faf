"""Whitening against numpy's own decomposition and exact whole-number sums."""

import math

import numpy as np
import pytest

from shelfdocs.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def _compare(spark, rows, most=32):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), most).collect()
    usable = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in r[1]] for r in usable])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    rank = min(most, np.linalg.matrix_rank(centred.T @ centred / n))
    values, vectors = values[::-1][:rank], vectors[:, ::-1][:, :rank]
    expected = centred @ vectors / np.sqrt(values)
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert len(found) == n * rank
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error <= 1e-6
        assert r.explained == pytest.approx(values[r.component - 1] / (centred ** 2).sum() * n, rel=1e-9)
    for row, total, (vec_id, *_) in zip(expected, deviation, usable):
        assert by_id[vec_id][1].deviation == (total if total < 2**63 else None)
        for c in range(rank):
            assert abs(by_id[vec_id][c + 1].whitened) == pytest.approx(abs(row[c]), abs=1e-7)


def test_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(5)
    mixed = draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12))
    rows = [(k, v.tolist(), "clash", 1) for k, v in enumerate(mixed)]
    rows += [(900, None, None, None), (901, [None] * 12, "x", 1), (902, [math.nan] + [0.0] * 11, "x", 1),
             (903, [math.inf] + [0.0] * 11, "x", 1), (904, [], "x", 1)]
    _compare(spark, rows)
    _compare(spark, rows, most=5)


def test_dependent_constant_and_huge_entries(spark):
    draw = np.random.default_rng(6)
    whole = draw.integers(-9, 9, size=(80, 3))
    dependent = np.column_stack([whole, whole.sum(axis=1), np.full(80, 7)])
    _compare(spark, [(k, [float(c) for c in v], None, None) for k, v in enumerate(dependent)])
    _compare(spark, [(k, [float(c) * 2.0 ** 24 for c in v], None, None) for k, v in enumerate(dependent)])


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0], None, None) for k in range(5)], SCHEMA)
    for table in (same, same.limit(0), same.limit(1)):
        assert whitening.whiten(table).count() == 0


def test_eigenvalues_far_apart():
    draw = np.random.default_rng(7)
    basis = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    values = 10.0 ** -np.linspace(0, 9, 40)
    found, vectors = whitening.principal_components(basis * values @ basis.T, 40)
    assert found == pytest.approx(values, rel=1e-5)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
