"""Near-duplicate embeddings by lattice hashing and exact cosines.

Every vector is projected at random to eight dimensions, several times over, and each
projection is decoded to the closest point of the E8 lattice. A vector is filed under
its own lattice point and looks into the closest neighbouring ones. Vectors that meet
are compared by their cosine, and the links found join them into components. Then the
members of each component are compared with each other once, which counts the links
of every vector.

Equal vectors are one row with a number of copies. A lattice cell or component with very
many rows is cut into blocks, and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.arrow_text import shuffle_parts, stored
from storefront.llm.components import connected_components

# Projections, and neighbouring cells looked into in each. Of the pairs at a cosine of exactly 0.98,
# about 3 in 10,000 meet in none of these; closer pairs are missed more rarely.
TABLES = 6
PROBES = 2
# Side of a lattice cell for unit vectors projected by standard normal entries.
CELL = 1.0
# Rows of a cell or component that one task compares with as many others.
BLOCK_ROWS = 8192
# Cells or components cut into blocks may travel to every task up to this number.
_MOST_CUT = 100_000
# Groups up to this size are compared by shifting all rows against themselves.
_SMALL_GROUP = 24
# Rows compared with a whole block at once.
_STRIP = 512


@lru_cache
def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: the steps to the neighbouring cells."""
    whole = [
        [sign[axes.index(i)] if i in axes else 0 for i in range(8)]
        for axes in combinations(range(8), 2)
        for sign in product((1, -1), repeat=2)
    ]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + half, dtype=float)


def _even_sum_point(points: np.ndarray) -> np.ndarray:
    """The closest integer points with an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = points[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_points(points: np.ndarray) -> np.ndarray:
    """The closest E8 lattice point of every row: integers, or integers and a half, with an even sum."""
    whole, half = _even_sum_point(points), _even_sum_point(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _cells(units: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Codes of each row's own cell and its closest neighbours, for every table: (rows, tables, 1 + probes)."""
    rng = np.random.default_rng([8, units.shape[1]])
    factors = rng.integers(1, 1 << 62, 8) | 1
    codes = np.empty((len(units), tables, 1 + probes), dtype=np.int64)
    steps = shortest_vectors()
    for table in range(tables):
        points = units @ rng.normal(size=(units.shape[1], 8)) / CELL
        own = lattice_points(points)
        closest = np.argsort((own - points) @ steps.T, axis=1, kind="stable")[:, :probes]
        near = np.concatenate([own[:, None], own[:, None] + steps[closest]], axis=1)
        codes[:, table] = (near * 2).astype(np.int64) @ factors
    return codes


def _matrix(vectors: pa.Array, dim: int, width: str) -> np.ndarray:
    """Rows of packed numbers as unit vectors in double precision."""
    values = np.frombuffer(b"".join(vectors.to_pylist()), dtype=width).reshape(-1, dim).astype(float)
    values /= np.abs(values).max(axis=1, keepdims=True)  # very large or small entries must not overflow
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _packed(rows: DataFrame, width: str) -> DataFrame:
    """``id``, ``label``, ``dim`` and the packed ``vector``, null where a vector can't link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype(width)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            packed = []
            for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
                own = entries[end - size : end]
                packed.append(own.tobytes() if own.any() and np.isfinite(own).all() else None)
            columns = [batch.column("id"), batch.column("label"), pa.array(sizes.astype(np.int32))]
            yield pa.record_batch([*columns, pa.array(packed, pa.binary())], names=["id", "label", "dim", "vector"])

    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("label", rows.schema["label"].dataType),
         T.StructField("dim", T.IntegerType()), T.StructField("vector", T.BinaryType())]
    )
    return rows.mapInArrow(run, schema)


def _filed(nodes: DataFrame, width: str) -> DataFrame:
    """Every node once for each lattice cell that it lies in or looks into: adds ``way`` and ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dim").to_numpy()
            for dim in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dim))
                codes = _cells(_matrix(part.column("vector"), int(dim), width), TABLES, PROBES)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes[0].size).cast(pa.list_(pa.int64()))
                yield pa.record_batch([*part.columns, lists], names=[*part.schema.names, "cells"])

    nodes = nodes.select("node", "label", "dim", "vector")
    with_cells = T.StructType([*nodes.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])
    ways = nodes.mapInArrow(run, with_cells).select("*", F.posexplode("cells").alias("way", "cell")).drop("cells")
    return ways.withColumn("way", F.expr(f"way div {1 + PROBES}").cast("int"))


def _in_blocks(rows: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Deal rows to tasks by ``keys``; a group of over ``block_rows`` rows becomes all pairs of its blocks.

    Adds ``low`` and ``high``, the two blocks that meet, and ``second``: whether a row is of
    the higher one. Each task's rows are sorted by group and pair of blocks.
    """
    large = stored(rows.groupBy(*keys).count().filter(F.col("count") > block_rows), "large-groups")
    if large.limit(_MOST_CUT + 1).count() <= _MOST_CUT:
        large = F.broadcast(large)
    order = [*keys, "low", "high"]
    return (
        rows.join(large, keys, "left")
        .withColumn("_blocks", F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int"))
        .withColumn("_own", F.expr("pmod(xxhash64(node), _blocks)").cast("int"))
        .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
        .withColumn("low", F.least("_own", "_other"))
        .withColumn("high", F.greatest("_own", "_other"))
        .withColumn("second", F.col("_own") > F.col("low"))
        .drop("count", "_blocks", "_own", "_other")
        .repartition(shuffle_parts(rows.sparkSession), *order)
        .sortWithinPartitions(*order)
    )


def _changes(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before it in any key."""
    changed = np.zeros(max(0, rows.num_rows - 1), dtype=bool)
    for key in keys:
        column = rows.column(key)
        changed |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return changed


def _one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows, cut only between groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting and _changes(_one_batch([waiting[-1].slice(waiting[-1].num_rows - 1), batch.slice(0, 1)]), keys)[0]:
            yield _one_batch(waiting)
            waiting = []
        changes = np.flatnonzero(_changes(batch, keys))
        if len(changes):
            yield _one_batch([*waiting, batch.slice(0, changes[-1] + 1)])
            waiting, batch = [], batch.slice(changes[-1] + 1)
        waiting.append(batch)
    if waiting:
        yield _one_batch(waiting)


class _Groups:
    """Consecutive groups of vectors of one length."""

    def __init__(self, rows: pa.RecordBatch, keys: list[str], width: str):
        self.nodes = rows.column("node").to_numpy()
        self.units = _matrix(rows.column("vector"), rows.column("dim")[0].as_py(), width)
        self.group = np.cumsum(np.r_[0, _changes(rows, keys)])
        self.sizes = np.bincount(self.group)
        ends = np.cumsum(self.sizes)
        self.large = [slice(ends[g] - self.sizes[g], ends[g]) for g in np.flatnonzero(self.sizes > _SMALL_GROUP)]

    def small_pairs(self, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All close pairs of the small groups."""
        left = np.flatnonzero(self.sizes[self.group] <= _SMALL_GROUP)
        for shift in range(1, _SMALL_GROUP):
            left = left[left + shift < len(self.group)]
            left = left[self.group[left] == self.group[left + shift]]
            if not len(left):
                return
            near = left[np.einsum("ij,ij->i", self.units[left], self.units[left + shift]) >= least]
            yield near, near + shift


def _of_one_length(batches: Iterator[pa.RecordBatch], keys: list[str], width: str) -> Iterator[tuple[pa.RecordBatch, _Groups]]:
    for rows in _whole_groups(batches, keys):
        edges = np.r_[0, np.flatnonzero(_changes(rows, ["dim"])) + 1, rows.num_rows]
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = rows.slice(start, end - start)
            yield part, _Groups(part, keys, width)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the classes of each ``a`` and ``b``."""
    parent = list(range(len(label)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(label[a].tolist(), label[b].tolist()):
        low, high = sorted((root(x), root(y)))
        parent[high] = low
    return np.array([root(x) for x in range(len(label))])[label]


def joining_pairs(units: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs that connect the rows as all close pairs would, about one for each row.

    Strips of rows are compared with all rows that are left. Rows known to be connected
    stand together, so a strip of them need not be compared with the others of their class.
    """
    label = np.arange(len(units))
    left = label
    while len(left) > 1:
        left = left[np.argsort(label[left], kind="stable")]
        strip, others = left[:_STRIP], left
        if label[strip[0]] == label[strip[-1]]:
            others = others[label[others] != label[strip[0]]]
        close = units[strip] @ units[others].T >= least
        while True:
            apart = close & (label[strip][:, None] != label[others])
            found = apart.any(axis=0)
            if not found.any():
                break
            a, b = strip[apart[:, found].argmax(axis=0)], others[found]
            yield a, b
            label = _merged(label, a, b)
        left = left[_STRIP:]


def _links(cells: DataFrame, width: str, least: float, block_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the close vectors of every lattice cell."""
    keys = ["dim", "label", "way", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, groups in _of_one_length(batches, [*keys, "low", "high"], width):
            found = list(groups.small_pairs(least))
            for span in groups.large:
                found += [(span.start + a, span.start + b) for a, b in joining_pairs(groups.units[span], least)]
            for a, b in found:
                yield pa.record_batch([pa.array(groups.nodes[a]), pa.array(groups.nodes[b])], names=["a", "b"])

    return _in_blocks(cells, keys, block_rows).mapInArrow(run, "a long, b long")


def _close_rows(units: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """For each row of ``a``, how many vectors of ``b`` are close to it, and the other way round."""
    total = np.zeros(len(units))
    same = a is b
    for start in range(0, len(a), _STRIP):
        strip = a[start : start + _STRIP]
        close = units[strip] @ units[b].T >= least
        if same:
            close[np.arange(len(strip)), start + np.arange(len(strip))] = True  # itself, whatever the rounding
        total[strip] += close @ copies[b]
        if not same:
            total[b] += copies[strip] @ close
    return total


def _near_counts(members: DataFrame, width: str, least: float, block_rows: int) -> DataFrame:
    """``node`` and ``near``: the vectors of its component that are close to it, itself and its copies included."""
    keys = ["dim", "component"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in _of_one_length(batches, [*keys, "low", "high"], width):
            copies = rows.column("copies").to_numpy().astype(float)
            second = rows.column("second").to_numpy(zero_copy_only=False)
            across = rows.column("low").to_numpy() != rows.column("high").to_numpy()
            near = np.where(across, 0, copies)
            for a, b in groups.small_pairs(least):
                counted = ~across[a] | (second[a] != second[b])
                a, b = a[counted], b[counted]
                near += np.bincount(a, copies[b], len(near)) + np.bincount(b, copies[a], len(near))
            for span in groups.large:
                every = np.arange(groups.sizes[groups.group[span.start]])
                a, b = (every[~second[span]], every[second[span]]) if across[span.start] else (every, every)
                near[span] = _close_rows(groups.units[span], copies[span], a, b, least)
            yield pa.record_batch([rows.column("node"), pa.array(near.astype(np.int64))], names=["node", "near"])

    pieces = _in_blocks(members, keys, block_rows).mapInArrow(run, "node long, near long")
    return pieces.groupBy("node").agg(F.sum("near").alias("near"))


def embedding_duplicates(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least_cosine``, and group them.

    Returns one row per input row: the id under its own name; ``n_links``, the other vectors
    linked to it directly; ``component_id``, the smallest id reachable by links; and ``kept``,
    true for the vector whose id that is. Every link returned has been checked in double
    precision. Vectors that share no lattice cell with any vector of their component may be missed.

    Null labels are equal to nothing. Vectors that are null, empty, zero, or hold null or
    non-finite entries link with nothing, nor do vectors of different lengths: each is its own
    component. Rows may repeat: equal vectors link with each other. Null ids never name a component
    that has another id. Empty tables give empty results; further columns are ignored.
    """
    width = "<f4" if isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType) else "<f8"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    packed = stored(_packed(rows, width), "packed-vectors")
    same = ["label", "dim", "vector"]
    nodes = stored(
        packed.filter("label IS NOT NULL AND vector IS NOT NULL")
        .groupBy(*same).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    joined = connected_components(_links(_filed(nodes, width), width, least_cosine, block_rows))
    linked = stored(nodes.join(joined.withColumnRenamed("id", "node"), "node"), "linked-vectors")
    least_ids = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    counts = _near_counts(linked.select("node", "dim", "component", "copies", "vector"), width, least_cosine, block_rows)
    found = linked.select("node", "component").join(least_ids, "component").join(counts, "node")
    known = stored(
        nodes.join(found, "node", "left").select(
            *same, (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
        ),
        "vector-links",
    )
    component = F.coalesce("component_id", "id")
    return packed.join(known, same, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
