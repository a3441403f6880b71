"""Embedding whitening: vectors along the directions in which all vary most, each scaled to unit variance.

Entries become whole numbers (1024 steps to the unit), so the scatter matrix
over all vectors is exact: tasks add up products, and Spark adds up the tasks'
sums.  Its eigenvalues are the roots of its exact characteristic polynomial
(``exact_spectrum``), so neither the order of the rows nor rounding moves them.
Only sums cross between tasks and the driver: d * (d + 3) / 2 numbers for vectors of d entries.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelab.llm.exact_spectrum import characteristic_polynomial, largest_roots, null_space_vectors

STEPS = 1024
OFFSET = 100_000
# Entries beyond it (in steps) don't count as finite.
LARGEST = 2**40
# Sums of products of doubles are exact below it.
EXACT = 2**53


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda v: F.abs(v * F.lit(float(STEPS))) < LARGEST), F.lit(False))


def _whole(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of vectors of one length as whole steps.  The offset is left out: it cancels in all centred sums."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).reshape(len(column), -1)


def _products(rows: np.ndarray) -> list[int]:
    """Exact sums of all products of two columns, the upper triangle row by row."""
    d = rows.shape[1]
    upper = np.triu_indices(d)
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < EXACT:
        return [int(v) for v in (rows.T @ rows)[upper]]
    whole = np.array([[int(v) for v in row] for row in rows], object)
    return [int(v) for v in whole.T.dot(whole)[upper]]


def scatter_sums(vectors: DataFrame, vector_col: str) -> dict[int, tuple[int, list[int], list[int]]]:
    """For each length of vectors: their number, the sums of their entries, and of all products of two entries."""
    def add_up(batches):
        totals: dict[int, list[int]] = {}
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column(0))
            for length in pa.compute.unique(lengths).to_pylist():
                rows = _whole(batch.column(0).filter(pa.compute.equal(lengths, length)))
                sums = [len(rows), *(int(v) for v in rows.astype(np.int64).sum(axis=0)), *_products(rows)]
                totals[length] = [a + b for a, b in zip(totals.get(length, [0] * len(sums)), sums)]
        for length, sums in totals.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([length] * len(sums), pa.int32()), pa.array(range(len(sums)), pa.int32()),
                pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))], ["length", "place", "total"])

    rows = (vectors.select(vector_col).mapInArrow(add_up, "length int, place int, total decimal(38,0)")
            .groupBy("length", "place").agg(F.sum("total").alias("total")).collect())
    found: dict[int, dict[int, int]] = {}
    for row in rows:
        found.setdefault(row.length, {})[row.place] = int(row.total)
    return {length: (sums[0], [sums[1 + i] for i in range(length)], [sums[i] for i in range(1 + length, len(sums))])
            for length, sums in found.items()}


def whiten(table: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its id, component, n, deviation, whitened, explained and identity_error.

    ``component`` counts from 1 by falling variance; ``n`` vectors took part; ``deviation`` is the sum over the entries
    of (n * x - S)**2 for whole steps x with sums S (null beyond a long); ``whitened`` has mean 0 and variance 1 over all
    vectors; ``explained`` is the component's share of all variance; ``identity_error`` is the largest entry of the
    whitened values' covariance minus the identity, measured over all rows.

    Vectors that are null, empty or hold null, infinite or NaN entries or such beyond 2**30 are left out, as are those
    whose length is not the most frequent one (the shorter of two).  Repeated rows and ids stay repeated.  Directions
    without variance have no component, so equal vectors give no rows.
    """
    usable = table.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{vector_col}`").alias("__vector")).where(
        _usable(F.col("__vector")) & (F.size("__vector") > 0))
    sums = scatter_sums(usable, "__vector")
    schema = (f"`{id_col}` {table.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not sums:
        return table.sparkSession.createDataFrame([], schema)
    d = min(sums, key=lambda length: (-sums[length][0], length))
    n, total, products = sums[d]
    # n times the sums of centred products: n**2 times the covariance, in whole numbers.
    scatter = [[0] * d for _ in range(d)]
    for i, j, product in zip(*np.triu_indices(d), products):
        scatter[i][j] = scatter[j][i] = n * product - total[i] * total[j]
    roots = largest_roots(characteristic_polynomial(table.sparkSession, scatter), components)
    directions = null_space_vectors(scatter, roots)
    scaled = directions * [float(n / root.sqrt()) for root in roots]
    trace, mean = sum(scatter[i][i] for i in range(d)), np.array([float(Decimal(t) / n) for t in total])
    explained = [float(root / trace) for root in roots]
    rows = usable.where(F.size("__vector") == d)

    def covariance(batches):
        first, second = np.zeros(len(roots)), np.zeros((len(roots), len(roots)))
        for batch in batches:
            whitened = (_whole(batch.column(0)) - mean) @ scaled
            first += whitened.sum(axis=0)
            second += whitened.T @ whitened
        sums = [*first, *second.flat]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.float64())], ["place", "total"])

    measured = np.zeros(len(roots) * (len(roots) + 1))
    for row in rows.select("__vector").mapInArrow(covariance, "place int, total double").groupBy("place").agg(
            F.sum("total").alias("total")).collect():
        measured[row.place] = row.total / n
    first, second = measured[: len(roots)], measured[len(roots) :].reshape(len(roots), len(roots))
    error = float(np.abs(second - np.outer(first, first) - np.eye(len(roots))).max(initial=0))
    squares, sums_float = sum(t * t for t in total), np.array(total, object)

    def project(batches):
        for batch in batches:
            whole, k = _whole(batch.column(1)), len(roots)
            whitened = (whole - mean) @ scaled
            exact = whole.astype(np.int64).astype(object)
            deviation = n * n * (exact * exact).sum(axis=1) - 2 * n * exact.dot(sums_float) + squares
            deviation = [v if v < 2**63 else None for v in deviation]
            each = np.repeat(np.arange(len(whole)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(whole))),
                pa.array([n] * len(each), pa.int64()), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel()), pa.array(np.tile(np.array(explained, float), len(whole))),
                pa.array(np.full(len(each), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(id_col, "__vector").mapInArrow(project, schema)
