"""Whitened principal components of embeddings.

Vectors become whole numbers first, so sums over any number of rows are exact and do not
depend on how Spark cuts the table. The mean is taken off before anything is multiplied;
products of whole numbers centred on the nearest whole mean add up exactly as well.

Spark reduces the table to one matrix of products, as wide as a vector is long. It is
factored into a triangle by Cholesky's method, largest remaining variance first, which also
tells the rank. One-sided Jacobi rotations then make the triangle's columns orthogonal:
their squared lengths are the eigenvalues and their directions the components. The matrix is
never squared, so small components keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfdocs.llm.tables import materialise, on_workers

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
#: Entries beyond this many steps count as this many.
MOST_STEPS = 1 << 40
#: Columns are orthogonal after about ten sweeps over all pairs.
_MOST_SWEEPS = 60


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of a matrix."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), -1) if len(column) else entries.reshape(0, 0)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(matrix.ravel(), kind))


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with whole numbers, without vectors that lack a finite entry.

    All vectors must be equally long: where lengths differ, the most frequent one counts (the
    longer one in a tie) and other vectors are left out, as are vectors without entries.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = on_workers(embeddings).select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(finite)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (common.length if common else -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.clip(np.floor(_matrix(batch.column("vector")) * STEPS_PER_UNIT), -MOST_STEPS, MOST_STEPS)
            yield pa.record_batch({"vec_id": batch.column("vec_id"),
                                   "vector": _lists(steps.astype(np.int64) + OFFSET, pa.int64())})

    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector array<bigint>")


def column_sums(vectors: DataFrame) -> tuple[int, list]:
    """Number of vectors and the sum of each of their entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, 0
        for batch in batches:
            if len(batch):
                rows, sums = rows + len(batch), sums + _matrix(batch.column("vector")).sum(axis=0)
        if rows:
            yield pa.record_batch({"rows": pa.array([rows], pa.int64()), "sums": _lists(sums[None], kind.value_type)})

    kind = pa.list_(pa.int64() if "bigint" in vectors.schema["vector"].dataType.simpleString() else pa.float64())
    element = vectors.schema["vector"].dataType.simpleString()
    parts = vectors.select("vector").mapInArrow(run, f"rows long, sums {element}")
    found = parts.select("rows", F.posexplode("sums")).groupBy("pos").agg(
        F.sum("rows"), F.sum("col")).orderBy("pos").collect()
    return (found[0][1] if found else 0), [row[2] for row in found]


def centred_products(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of their entries, ``centre`` taken off first."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = (_matrix(batch.column("vector")) - centre).astype(np.float64)
                total += rows.T @ rows
        yield pa.record_batch({"i": pa.array(range(width), pa.int32()), "products": _lists(total, pa.float64())})

    parts = vectors.select("vector").mapInArrow(run, "i int, products array<double>")
    found = parts.select("i", F.posexplode("products")).groupBy("i", "pos").agg(F.sum("col"))
    matrix = np.zeros((width, width))
    for i, j, value in found.toLocalIterator():
        matrix[i, j] = value
    return matrix


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per independent direction.

    With its rows in the order of the pivots the factor is a lower triangle.
    """
    left, columns = matrix.astype(np.float64), []
    smallest = np.finfo(float).eps * len(matrix) * max(left.diagonal(), default=0.0)
    while len(columns) < len(matrix):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= smallest:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot], left[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the columns' outer products keep their sum.

    Each turn pairs all columns at once, as in a round-robin tournament.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    order, half = np.arange(len(columns)), len(columns) // 2
    # Rounding leaves cosines of this order between orthogonal columns.
    right_angle = 4 * np.finfo(float).eps * max(columns.shape[1], 1)
    for _ in range(_MOST_SWEEPS):
        rotated = False
        for _ in range(len(columns) - 1):
            a, b = order[:half], order[half:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            turned = np.abs(xy) > right_angle * size
            if turned.any():
                rotated = True
                zeta = (yy - xx) / np.where(turned, 2 * xy, 1.0)
                tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                tangent = np.where(turned, tangent, 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                sine = (cosine * tangent)[:, None]
                columns[a], columns[b] = cosine[:, None] * x - sine * y, sine * x + cosine[:, None] * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not rotated:
            break
    return columns.T


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without variance have none. Of either sign, the one whose largest entry is
    positive is taken.
    """
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = np.einsum("ij,ij->j", columns, columns)
    chosen = np.argsort(-values, kind="stable")[:min(most, np.count_nonzero(values))]
    directions = columns[:, chosen] / np.sqrt(values[chosen])
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], axis=0) if len(chosen) else 1.0
    return values[chosen], directions * np.sign(largest)


def _squared_deviation(steps: np.ndarray, rows: int, rest: np.ndarray) -> list:
    """Sum over entries of (rows * entry - sum of the entry)**2, exactly; None beyond 64 bits."""
    if steps.shape[1] * (float(rows) * (np.abs(steps).max(initial=0) + 1)) ** 2 < 2.0 ** 62:
        return ((rows * steps - rest) ** 2).sum(axis=1).tolist()
    exact = ((steps.astype(object) * rows - rest.astype(object)) ** 2).sum(axis=1)
    return [value if value < 1 << 63 else None for value in exact]


def whiten(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector on the leading components, scaled so that each has variance 1.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error`` with a row
    per vector and component: ``n`` vectors in all, ``deviation`` the exact squared distance
    from the mean times n squared (null where it exceeds 64 bits), ``explained`` the
    component's share of all variance, ``identity_error`` how far the covariance of the
    whitened vectors, measured over all rows, is from the identity.

    Vectors that are null or have null or non-finite entries are left out. Repeated rows count
    each time. Where all vectors lie in fewer dimensions there are fewer components; equal
    vectors and empty tables give an empty result. Other columns are not looked at. The matrix
    of products is held by the driver: 8 MB for vectors of 1,000 entries.
    """
    vectors = materialise(whole_vectors(embeddings, id_col, vector_col), "whole-vectors")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows, sums = column_sums(vectors)
    # The nearest whole mean, and what is left of the mean, as whole numbers over ``rows``.
    centre = np.array([(2 * s + rows) // (2 * rows) for s in sums], np.int64)
    rest = np.array([s - rows * int(c) for s, c in zip(sums, centre)], np.int64)
    offset = rest / max(rows, 1)
    covariance = centred_products(vectors, centre) / max(rows, 1) - np.outer(offset, offset)
    values, directions = principal_components(covariance, components)
    explained = [float(v) for v in values / covariance.trace()] if len(values) else []
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                steps = _matrix(batch.column("vector")) - centre
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"),
                    "deviation": pa.array(_squared_deviation(steps, rows, rest), pa.int64()),
                    "vector": _lists((steps - offset) @ scaled, pa.float64())})

    projected = materialise((vectors if len(values) else vectors.limit(0)).mapInArrow(
        project, f"vec_id {kind}, deviation long, vector array<double>"), "whitened")
    error = 0.0
    if len(values):
        mean = np.array(column_sums(projected)[1]) / rows
        error = float(np.abs(centred_products(projected, mean) / rows - np.eye(len(values))).max())
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (projected.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
