"""Near-duplicate documents by SimHash fingerprints, linked through a pigeonring filter.

A fingerprint has 64 bits, laid out as a ring of ``limit + 1`` segments. If two
fingerprints differ in at most ``limit`` bits, there is a segment on the ring
from which every chain of l consecutive segments differs in at most
l * limit / (limit + 1) bits. So the first segment of such a chain agrees
exactly and the second differs in at most one bit, hence agrees in one of its
halves. Fingerprints meet by (start, first segment, half of the second); within
such a group the rest of the chain prunes candidates before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, shuffle_parts, stored, text_slices
from storefront.llm.components import connected_components

BITS = 64
SEED = 42
# Groups up to this size are compared by shifting the sorted group against itself.
_SMALL_GROUP = 24


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    )
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits in a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = [fingerprint(text, shingle_words) for text in part.column("text").to_pylist()]
            signed = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.record_batch([part.column("id"), signed], names=["id", "fingerprint"])

    return ids_and_bytes(docs, id_col, text_col).mapInArrow(run, "id long, fingerprint long")


class _Ring:
    """Where the segments lie, and the masks of a chain from each start."""

    def __init__(self, limit: int):
        self.limit = limit
        m = limit + 1
        edges = [round(i * BITS / m) for i in range(m + 1)]
        self.segments = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(m)]
        middle = [(edges[i] + edges[i + 1]) // 2 for i in range(m)]
        self.halves = [
            (sum(1 << b for b in range(edges[i], middle[i])), sum(1 << b for b in range(middle[i], edges[i + 1])))
            for i in range(m)
        ]

    def keys(self) -> list[tuple[int, int]]:
        """(start, mask of the bits that must agree) of every way to meet."""
        m = len(self.segments)
        if m == 1:
            return [(0, (1 << BITS) - 1)]
        return [(i, self.segments[i] | half) for i in range(m) for half in self.halves[(i + 1) % m]]

    def close(self, differing: np.ndarray, start: int) -> np.ndarray:
        """Which XOR values pass every chain from ``start``; the last chain is the full distance."""
        m, left, chain = len(self.segments), np.arange(len(differing)), 0
        for length in range(1, m + 1):
            chain |= self.segments[(start + length - 1) % m]
            bits = np.bitwise_count(differing[left] & np.uint64(chain))
            left = left[bits <= length * self.limit // m]
        return left


def _links_of_group(values: np.ndarray, ids: np.ndarray, start: int, ring: _Ring) -> Iterator[tuple]:
    """Links that join a group's components; a row leaves the group once something has reached it."""
    waiting = np.arange(len(values))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = ring.close(values[waiting] ^ values[at], start)
            if len(near):
                found = waiting[near]
                yield np.full(len(found), ids[at]), ids[found]
                reached.extend(found)
                waiting = np.delete(waiting, near)


def _links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray, starts: np.ndarray, ring: _Ring) -> Iterator[tuple]:
    """Links among rows sorted by key."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero(sizes[group] <= _SMALL_GROUP)
    for shift in range(1, _SMALL_GROUP):
        left = small[small + shift < len(keys)]
        left = left[group[left] == group[left + shift]]
        if not len(left):
            break
        for start in np.unique(starts[left]):
            own = left[starts[left] == start]
            near = own[ring.close(values[own] ^ values[own + shift], int(start))]
            yield ids[near], ids[near + shift]
    for g in np.flatnonzero(sizes > _SMALL_GROUP):
        span = slice(edges[g], edges[g + 1])
        yield from _links_of_group(values[span], ids[span], int(starts[edges[g]]), ring)


def _complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut only between different keys."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if not batch.num_rows:
            continue
        way, key = columns[0], columns[1]
        changes = np.flatnonzero((way[1:] != way[:-1]) | (key[1:] != key[:-1]))
        if waiting and (waiting[-1][0][-1], waiting[-1][1][-1]) != (way[0], key[0]):
            yield [np.concatenate(c) for c in zip(*waiting)]
            waiting = []
        if len(changes):
            cut = changes[-1] + 1
            yield [np.concatenate(c) for c in zip(*waiting, [c[:cut] for c in columns])]
            waiting, columns = [], [c[cut:] for c in columns]
        waiting.append(columns)
    if waiting:
        yield [np.concatenate(c) for c in zip(*waiting)]


def near_links(nodes: DataFrame, limit: int) -> DataFrame:
    """Links ``a``, ``b`` between ids that connect all fingerprints within ``limit`` bits.

    ``nodes`` has one ``id`` per distinct ``fingerprint``. Within a group of close
    fingerprints enough links are returned to connect it, not all of its pairs.
    """
    ring = _Ring(limit)
    ways = ring.keys()
    ways_of = np.array([start for start, _ in ways])
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for _, mask in ways]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for way, key, value, ids in _complete_groups(batches):
            group = np.cumsum(np.r_[0, (way[1:] != way[:-1]) | (key[1:] != key[:-1])])
            found = list(_links(group, value.view(np.uint64), ids, ways_of[way], ring))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in signed))
    return (
        nodes.select(F.posexplode(keys).alias("way", "key"), "fingerprint", "id")
        .repartition(shuffle_parts(nodes.sparkSession), "way", "key")
        .sortWithinPartitions("way", "key")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or by steps.

    Letters A-Z are lower-cased; words are runs without ASCII white space; a text
    with fewer than ``shingle_words`` words is one shingle. Returns one row per
    input row: the id under its own name, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Texts without words, null texts
    included, have fingerprint zero and are linked like any other. Null ids share
    their fingerprint's group but never name one, unless a group has no other id.
    Empty tables give empty results; further columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(near_links(nodes.filter("id IS NOT NULL"), max_bits))
    named = nodes.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group of ``near_duplicates``, all columns unchanged: that with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, shingle_words, max_bits, "__row", text_col).select("__row", "component_id")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("__row").alias("row"))
    first = (
        rows.select("__row", id_col).join(groups, "__row")
        .groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias("__row"))
    )
    return rows.join(first, "__row", "left_semi").select(docs.columns)
