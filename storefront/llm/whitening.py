"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Vectors are rounded down to whole numbers of a small step, so the sums behind the mean and
the covariance are exact, in whatever order tasks add them up. Each distinct vector counts
once. The covariance is as large as the vectors are long, however many there are; its
eigenvectors are found by contour integration (FEAST): complex shifted solves around an
interval project onto the eigenvectors of its eigenvalues, a Rayleigh-Ritz step separates
them, and the inertia of the shifted matrix tells how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import shuffle_parts, stored

# Steps in which entries are counted: 1/256.
STEPS = 256
# Points of the quadrature on the half circle.
_NODES = 8
_PASSES = 12
_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What a whitening has learnt: exact sums, and one column of ``axes`` per component."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray
    trace: float

    @property
    def dim(self) -> int:
        return len(self.sums)

    def project(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([total / self.n for total in self.sums])
        return (rows - mean) @ self.axes / np.sqrt(self.eigenvalues)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The exact sum of (n * x - sums) ** 2 over the entries of every row x."""
        reach = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach * reach * max(1, self.dim) < 1 << 63 else object
        return ((rows.astype(kind) * self.n - np.array(self.sums, dtype=kind)) ** 2).sum(axis=1)


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``, from the signs of its pivots.

    Symmetric elimination with one or two rows at a time keeps the inertia (Sylvester's law).
    """
    rest, positive = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        k = int(diagonal.argmax())
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if not rest[i, j]:
            break
        pivots = [k] if diagonal[k] >= 0.64 * abs(rest[i, j]) else [i, j]  # 0.64 bounds the growth of entries
        others = np.delete(np.arange(len(rest)), pivots)
        block, side = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        positive += 1 if len(pivots) == 2 else int(block[0, 0] > 0)  # a block of two has one of each sign
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return positive


def _interval(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval that holds the ``count`` greatest positive eigenvalues, and how many it holds.

    More than ``count`` lie in it only where eigenvalues are equal to rounding, fewer where
    not so many are positive.
    """
    top = float(np.abs(matrix).sum(axis=1).max())
    low, high = len(matrix) * np.finfo(float).eps * top, top * (1 + 1e-9)
    inside = eigenvalues_above(matrix, low) if top else 0
    upper = high
    while inside > count and upper - low > 1e-13 * top:
        middle = (low + upper) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= count:
            low, inside = middle, above
        else:
            upper = middle
    return low, high, inside


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    size = len(matrix)
    low, high, inside = _interval(matrix, count) if size else (0.0, 0.0, 0)
    if not inside:
        return np.zeros(0), np.zeros((size, 0))
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    turns = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    solvers = [(low + high) / 2 + turn for turn in turns]
    width = min(size, 2 * inside + 8)
    while True:
        space = np.random.default_rng(0).normal(size=(size, width))
        settled = False
        for _ in range(_PASSES):
            space = sum(
                (weight / 2 * turn * np.linalg.solve(shift * np.eye(size) - matrix, space)).real
                for weight, turn, shift in zip(weights, turns, solvers)
            )
            space = np.linalg.qr(space)[0]
            values, mix = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ mix
            found = np.flatnonzero(values > low)[::-1]
            error = np.abs(matrix @ space[:, found] - space[:, found] * values[found]).max(initial=0)
            if settled:  # one pass more than needed
                return values[found[:count]], space[:, found[:count]]
            settled = len(found) == inside and error <= size * np.finfo(float).eps * high
        if width == size:
            raise ArithmeticError("the eigenvectors of the covariance did not converge")
        width = min(size, 2 * width)


def _counted(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``dim`` and the whole numbers ``x`` (packed) of all usable vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            entries = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS)
            fits = np.abs(entries) < 2.0**62  # false for NaN, too
            whole = np.where(fits, entries, 0).astype(np.int64)
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            bad = np.r_[0, np.cumsum(~fits)]
            kept = np.flatnonzero((bad[ends] == bad[ends - sizes]) & (sizes > 0))
            packed = [whole[ends[i] - sizes[i] : ends[i]].tobytes() for i in kept]
            columns = [batch.column("id").take(pa.array(kept)), pa.array(sizes[kept]), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, names=["id", "dim", "x"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.filter("vector IS NOT NULL").mapInArrow(run, "id long, dim long, x binary")


def _whole_rows(column: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, dim)


def _exact_sums(distinct: DataFrame, dim: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums of entries, and sums of products of entries, all exact."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1), dtype=object)
        for batch in batches:
            rows = np.c_[np.ones(batch.num_rows, np.int64), _whole_rows(batch.column("x"), dim)]
            peak = int(np.abs(rows).max(initial=0))
            kind = float if peak * peak * len(rows) < 1 << 53 else object
            products = rows.astype(kind).T @ rows.astype(kind)
            total += products.astype(np.int64).astype(object) if kind is float else products
        lists = [pa.array(row, _EXACT) for row in total.tolist()]
        column = pa.ListArray.from_arrays(np.arange(dim + 2) * (dim + 1), pa.concat_arrays(lists))
        yield pa.record_batch([pa.array(range(dim + 1), pa.int32()), column], names=["row", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column("row").to_pylist(), batch.column("sums").to_pylist()):
                totals[row] = totals.get(row, 0) + np.array([int(value) for value in sums], dtype=object)
        if totals:
            sums = pa.array([row.tolist() for row in totals.values()], pa.list_(_EXACT))
            yield pa.record_batch([pa.array(list(totals), pa.int32()), sums], names=["row", "sums"])

    schema = "row int, sums array<decimal(38,0)>"
    # Each task keeps one running total per row of the matrix.
    parts = distinct.mapInArrow(partial, schema).repartition(shuffle_parts(distinct.sparkSession), "row")
    rows = {r.row: [int(v) for v in r.sums] for r in parts.mapInArrow(added, schema).collect()}
    products = np.array([rows[i] for i in range(dim + 1)], dtype=object)
    return products[0, 0], products[0, 1:].tolist(), products[1:, 1:]


def fit_whitening(distinct: DataFrame, dim: int, components: int) -> Whitening:
    """Learn from ``distinct`` rows of ``dim`` whole numbers (packed in ``x``); the divisor is their number."""
    n, sums, products = _exact_sums(distinct, dim)
    centred = products * n - np.multiply.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    covariance = np.array([[value / n**2 for value in row] for row in centred.tolist()])
    eigenvalues, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, eigenvalues, axes, sum(np.diag(centred).tolist()) / n**2)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.c_[np.ones(batch.num_rows), model.project(_whole_rows(batch.column("x"), model.dim))]
            total += rows.T @ rows
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    totals = distinct.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    sums = np.zeros((size + 1) ** 2)
    for row in totals.collect():
        sums[row["at"]] = row["total"]
    sums = sums.reshape(size + 1, size + 1) / model.n
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(size)).max())


def whiten(
    vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project every usable vector on the leading principal components, each scaled to variance 1.

    Entries are counted in steps of 1/256, rounded down; mean and covariance are those of the
    distinct vectors in these steps. Returns a row per vector and component, numbered from 1 by
    falling variance: the id under its own name, ``component``, ``n`` (distinct vectors),
    ``deviation`` (exact: the sum of (n * x - sums) ** 2 over the entries), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (how far the covariance of
    the whitened vectors is from the identity, the same in all rows).

    Vectors that are null or empty, or hold null, non-finite or huge entries (from 2 ** 54 on), are left
    out, as are those of another length than most distinct vectors have (of equally common lengths the
    shortest counts). Components without variance are left out, so a single distinct vector, or an empty
    table, gives no rows. Repeated rows are all returned and null ids stay null; further columns are ignored.
    """
    schema = (
        f"`{id_col}` long, component int, n long, deviation decimal(38,0), whitened double, "
        "explained double, identity_error double"
    )
    spark = vectors.sparkSession
    rows = _counted(vectors, id_col, vector_col)
    distinct = stored(rows.select("dim", "x").distinct(), "distinct-vectors")
    most = distinct.groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    if most is None:
        return spark.createDataFrame([], schema)
    distinct = distinct.filter(F.col("dim") == most.dim).select("x")
    model = fit_whitening(distinct, most.dim, components)
    size = len(model.eigenvalues)
    if not size:
        return spark.createDataFrame([], schema)
    error = identity_error(distinct, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole_rows(batch.column("x"), model.dim)
            times = np.repeat(np.arange(len(whole)), size)
            columns = [
                batch.column("id").take(pa.array(times)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(whole))),
                pa.array(np.full(len(times), model.n)),
                pa.array(model.deviations(whole).tolist(), _EXACT).take(pa.array(times)),
                pa.array(model.project(whole).ravel()),
                pa.array(np.tile(model.eigenvalues / model.trace, len(whole))),
                pa.array(np.full(len(times), error)),
            ]
            names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.record_batch(columns, names=names)

    return rows.filter(F.col("dim") == most.dim).mapInArrow(run, schema)
