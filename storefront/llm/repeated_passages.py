"""Passages that occur more than once in a corpus, found by sorting suffixes of its texts.

Sorting every suffix of a large corpus is not needed to find long repeats. In each
string of the wanted length one position is chosen by content alone, the one
whose next eight bytes have the least hash, so equal strings choose equal places.
Each chosen place is described by a stretch of half that length which every string
that chose it must contain; only stretches that occur twice are looked at again.

Their surroundings meet by the stretch's hash. There the text to the right of the
stretch's start and the text to its left, read backwards, are put in order by
deep-shallow sorting: eight bytes at a time to a shallow depth, then by blind tries
for the groups that still agree. The common prefixes of neighbours in both orders
tell exactly which strings occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, joined_bytes, shuffle_parts, text_slices

_GRAM = 8
# Eight-byte words that are compared one by one before the blind tries take over.
SHALLOW_WORDS = 4
# Size of the bit map of repeated stretches that every scan gets; it never grows.
MAP_BITS = 1 << 27
# Surroundings that are sorted at once, unless one stretch alone has more.
_SORT_ROWS = 20_000
# Never part of UTF-8, so what lies outside a document equals nothing inside one.
_OUTSIDE = 0xFF


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, hash, and first and last shift of every stretch that the strings of ``length`` bytes choose.

    A shift says how many bytes before the stretch a string starts.
    """
    half = length // 2
    window = length - _GRAM + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    padded = np.concatenate([data, np.zeros(window + _GRAM, np.uint8)])
    grams = np.lib.stride_tricks.sliding_window_view(padded, _GRAM)
    words = np.ascontiguousarray(grams[: len(data)]).view(np.uint64).ravel()
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    # The place is in the low half, so the leftmost of equal hashes is the least.
    ranked = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    rows = -(-len(ranked) // window) + 1
    blocks = np.full(rows * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(rows, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    starts = starts[starts + length <= np.repeat(ends[1:], np.diff(ends))[starts]]
    chosen = (np.minimum(back[starts], ahead[starts + window - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # The stretch lies right of the chosen place if the string has room for it there, else left of it.
    stretch = np.where(chosen - starts <= half, chosen, chosen - half)
    at, inverse = np.unique(stretch, return_inverse=True)
    low, high = np.full(len(at), length), np.zeros(len(at), np.int64)
    np.minimum.at(low, inverse, stretch - starts)
    np.maximum.at(high, inverse, stretch - starts)
    # Hash of a stretch: a polynomial over its bytes, from running sums modulo 2 ** 64.
    base = np.uint64(0x5851F42D4C957F2D)
    powers = np.multiply.accumulate(np.full(len(data), base))
    inverses = np.multiply.accumulate(np.full(len(data), np.uint64(pow(int(base), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * powers)])
    hashes = (sums[at + half] - sums[at]) * inverses[at]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x94D049BB133111EB)
    return at, hashes ^ hashes >> np.uint64(30), low, high


def _blind_trie(rows: np.ndarray, own: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Order rows that agree up to ``depth``, with each row's common prefix with the one before it.

    Each step branches where rows leave the first one, as the nodes of a blind trie do;
    bytes between branches are not looked at again.
    """
    stack = [(own, depth, depth)]
    while stack:
        own, depth, before = stack.pop()
        differs = rows[own, depth:] != rows[own[0], depth:]
        leaves = np.where(differs.any(axis=1), differs.argmax(axis=1) + depth, rows.shape[1])
        equal = leaves == rows.shape[1]
        if equal.all():
            yield own, np.r_[before, np.full(len(own) - 1, rows.shape[1])]
            continue
        # Split at the shallowest branch: by the byte there.
        least = int(leaves[~equal].min())
        column = rows[own, least]
        parts = [own[column == byte] for byte in np.unique(column)]
        stack.extend((part, least, least) for part in parts[:0:-1])
        stack.append((parts[0], least, before))


def deep_shallow_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order equally long byte rows; also each row's common prefix with the row before it in that order."""
    n, width = rows.shape
    words = np.ascontiguousarray(rows[:, : 8 * SHALLOW_WORDS]).view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    top = rows[order, : 8 * SHALLOW_WORDS]
    differs = top[1:] != top[:-1]
    common = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), 8 * SHALLOW_WORDS)].astype(np.int64)
    edges = np.flatnonzero(np.r_[common[:1] < 8 * SHALLOW_WORDS, common[1:] < 8 * SHALLOW_WORDS, True])
    for start, end in zip(edges[:-1], edges[1:]) if width > 8 * SHALLOW_WORDS else ():
        if end - start == 2:
            a, b = order[start : start + 2]
            differs = np.flatnonzero(rows[a] != rows[b])
            common[start + 1] = differs[0] if len(differs) else width
            if len(differs) and rows[a, differs[0]] > rows[b, differs[0]]:
                order[start : start + 2] = b, a
        elif end - start > 2:
            parts = list(_blind_trie(rows, order[start:end], 8 * SHALLOW_WORDS))
            first = common[start]
            order[start:end] = np.concatenate([part for part, _ in parts])
            common[start:end] = np.concatenate([lcp for _, lcp in parts])
            common[start] = first
    return order, common


def _repeated(around: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """For each surrounding and shift, whether the string with that shift occurs in another row."""
    half = length // 2
    right, right_common = deep_shallow_sort(around[:, half:])
    left, left_common = deep_shallow_sort(np.ascontiguousarray(around[:, half - 1 :: -1]))
    n = len(around)
    found = np.zeros((n, half + 1), dtype=bool)
    group = np.empty((2, n), dtype=np.int64)
    own = low <= high
    for shift in range(int(low[own].min()), int(high[own].max()) + 1) if own.any() else ():
        group[0, right] = np.cumsum(right_common < length - shift)
        group[1, left] = np.cumsum(left_common < shift)
        key = group[0] * (n + 1) + group[1]
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        found[order, shift] = np.r_[False, same] | np.r_[same, False]
    shifts = np.arange(half + 1)
    return found & (shifts >= low[:, None]) & (shifts <= high[:, None])


_SPAN = "id long, text_hash long, first long, last long"
_SPAN_NAMES = ["id", "text_hash", "first", "last"]


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The surroundings of every stretch that may occur twice."""
    half = length // 2

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 21):
            found = _stretches(*joined_bytes(part.column("text")), length)[1]
            yield pa.record_batch([pa.array(found.view(np.int64))], names=["stretch"])

    bit = F.pmod("stretch", F.lit(MAP_BITS))
    twice = docs.select("text").mapInArrow(hashes, "stretch long").groupBy("stretch").count().filter("count > 1")
    maps = (
        twice.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    )
    wanted = np.zeros((MAP_BITS // 32768 + 2, 4096), dtype=np.uint8)
    for bucket, bits in zip(maps["bucket"].to_pylist(), maps["bits"].to_pylist()):
        wanted[bucket] = np.frombuffer(bits, dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 21):
            data, ends = joined_bytes(part.column("text"))
            at, found, low, high = _stretches(data, ends, length)
            value = np.mod(found.view(np.int64), MAP_BITS)
            bucket, place = _bucket_and_place(value)
            keep = shared.value[bucket, place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
            at, found, low, high = at[keep], found[keep], low[keep], high[keep]
            row = np.searchsorted(ends, at, side="right") - 1
            for some in range(0, len(at), 20_000):
                own = slice(some, some + 20_000)
                index = at[own, None] + np.arange(-half, length)
                inside = (index >= ends[row[own], None]) & (index < ends[row[own] + 1, None])
                around = np.where(inside, data[np.clip(index, 0, len(data) - 1)], _OUTSIDE).astype(np.uint8)
                alone, sent = _collapse(around, found[own])
                # What is settled here needs no partner, so it is dealt out evenly and carries no text.
                key = np.where(alone, found[own], found[own] ^ (at[own] * 0x9E3779B1 + row[own]).view(np.uint64))
                yield batch_of(part, row[own], key, at[own], low[own], high[own], around, alone)
                # One of each kind still goes to other tasks, as evidence only: it has no shifts of its own.
                none, ruled_out = np.full(len(sent), length), np.zeros(len(sent), np.int64)
                yield batch_of(
                    part, row[own][sent], found[own][sent], at[own][sent], none, ruled_out, around[sent], none > 0
                )

    def batch_of(part, row, key, at, low, high, around, with_text) -> pa.RecordBatch:
        rows = pa.array(row)
        ends = np.concatenate([[0], np.cumsum(with_text * around.shape[1])]).astype(np.int32)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(around[with_text]))]
        start = joined_bytes(part.column("text"))[1][row]
        return pa.record_batch(
            [
                part.column("id").take(rows), part.column("text_hash").take(rows), pa.array(key.view(np.int64)),
                pa.array(at - start), pa.array(low), pa.array(high), pa.Array.from_buffers(pa.binary(), len(rows), buffers),
            ],
            names=["id", "text_hash", "stretch", "at", "low", "high", "around"],
        )

    schema = "id long, text_hash long, stretch long, at long, low long, high long, around binary"
    return docs.mapInArrow(cut, schema)


def _collapse(around: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have surroundings of their own, and one row of each kind that several rows share.

    Rows that share all of their surroundings are repeats of each other at every shift.
    """
    alone = np.ones(len(stretch), dtype=bool)
    _, inverse, counts = np.unique(stretch, return_inverse=True, return_counts=True)
    kinds: dict[bytes, list[int]] = {}
    for i in np.flatnonzero(counts[inverse] > 1):
        kinds.setdefault(around[i].tobytes(), []).append(i)
    shared = [rows for rows in kinds.values() if len(rows) > 1]
    for rows in shared:
        alone[rows] = False
    return alone, np.array([rows[0] for rows in shared], dtype=np.int64)


def _bucket_and_place(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where Spark's bitmap functions put a value that is not negative."""
    return np.where(value > 0, 1 + (value - 1) // 32768, 0), np.where(value > 0, (value - 1) % 32768, 0)


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``_SORT_ROWS`` rows, cut only between different stretches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < _SORT_ROWS:
            continue
        whole = pa.Table.from_batches(waiting).combine_chunks()
        keys = whole["stretch"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield whole.slice(0, cut)
        waiting = whole.slice(cut).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated strings lie: rows (id, text_hash, first, last) with the first and last byte covered.

    ``docs`` has ``id``, ``text`` as bytes and ``text_hash``. Spans of one text may overlap.
    """
    half = length // 2

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete(batches):
            settled = pc.equal(pc.binary_length(table["around"]), 0)
            done = table.filter(settled)
            yield spans_of(done, np.arange(len(done)), done["low"].to_numpy(), done["high"].to_numpy())
            own = table.filter(pc.invert(settled)).combine_chunks()
            if not len(own):
                continue
            around = joined_bytes(own["around"].chunk(0))[0].reshape(-1, half + length)
            found = _repeated(around, own["low"].to_numpy(), own["high"].to_numpy(), length)
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, start = np.nonzero(edges == 1)
            yield spans_of(own, row, start, np.nonzero(edges == -1)[1] - 1)

    def spans_of(table: pa.Table, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        """The bytes covered by the strings with the shifts ``low`` to ``high`` of some rows."""
        at, rows = table["at"].to_numpy()[row], pa.array(row)
        ids = [pa.concat_arrays(table[name].take(rows).chunks) if len(row) else pa.array([], pa.int64()) for name in ("id", "text_hash")]
        return pa.record_batch([*ids, pa.array(at - high), pa.array(at - low + length - 1)], names=_SPAN_NAMES)

    return (
        _surroundings(docs, length)
        .repartition(shuffle_parts(docs.sparkSession), "stretch")
        .sortWithinPartitions("stretch")
        .mapInArrow(compare, _SPAN)
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``length`` is even and at least 64. Texts are UTF-8 bytes; matches never cross
    documents, may overlap, and are judged on the texts as given, so all copies of a
    passage go, the first one too. Returns one row per input row: the id under its own
    name, ``n_bytes``, ``spans`` (the removed stretches as first and last byte, in order)
    and ``kept`` (the remaining bytes; they may start or end inside a character). Null
    texts count as empty; rows that repeat id and text are copies of each other.
    """
    if length % 2 or length < 16 * SHALLOW_WORDS:
        raise ValueError(f"length must be even and at least {16 * SHALLOW_WORDS}, not {length}")
    texts = ids_and_bytes(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    spans = (
        repeated_spans(texts, length).groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        .toDF("span_id", "span_hash", "spans")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, all_spans, kept = [], [], []
            for text, own in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                merged: list[dict] = []
                for span in sorted(own or [], key=lambda s: s["first"]):
                    if merged and span["first"] <= merged[-1]["last"] + 1:
                        merged[-1]["last"] = max(merged[-1]["last"], span["last"])
                    else:
                        merged.append(span)
                cuts = [0, *(x for s in merged for x in (s["first"], s["last"] + 1)), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                sizes.append(len(text))
                all_spans.append(merged)
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.record_batch(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(all_spans, kind), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"],
            )

    same = texts["id"].eqNullSafe(F.col("span_id")) & (texts["text_hash"] == F.col("span_hash"))
    return (
        texts.join(spans, same, "left").select("id", "text", "spans")
        .mapInArrow(remove, "id long, n_bytes long, spans array<struct<first: long, last: long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )
