"""Benchmark passages inside training documents, found with suffix arrays over the documents.

Each task cuts its documents into shards of bounded size and builds a suffix
array of every shard: the starts of all words, sorted by the text that follows.
Every suffix of the benchmark items is looked up in it by binary search, as far as
the shortest match that counts; matches of neighbouring suffixes are joined to the longest
ones. So every verbatim occurrence and its place is found, and no document text is shuffled. The suffix array is sorted by the first eight bytes of each suffix;
deeper bytes are compared only inside the ranges that a search arrives at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, keep_texts, stored, text_slices

# Letters A-Z become lower case; other ASCII bytes that are neither letter nor digit separate words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Benchmark text that one search block may hold; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20
# What is told of a match.
MATCH = ("item_id", "item_word", "first_word", "n_words")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class _Block:
    """The distinct windows of some benchmark items, and the items and words where each begins."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        places: dict[bytes, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                places.setdefault(b" ".join(words[i : i + window]) + b" ", []).append((item, i))
        self.ids = [item_id for item_id, _ in items]
        self.windows = list(places)
        self.places = list(places.values())
        self.lengths = [w.count(b" ") for w in self.windows]
        self.low = np.array([int.from_bytes(w[:8].ljust(8, b"\x00"), "big") for w in self.windows], np.uint64)
        self.high = np.array([int.from_bytes(w[:8].ljust(8, b"\xff"), "big") for w in self.windows], np.uint64)


class _Shard:
    """Documents joined into one text, with the sorted suffixes that start at a word."""

    def __init__(self, texts: list[bytes]):
        words = [words_of(text) for text in texts]
        self.n_words = np.array([len(w) for w in words], dtype=np.int64)
        # A line end closes each document and is in no window, so no match crosses documents.
        self.text = b"".join([b" ".join([*w, b"\n"]) for w in words])
        padded = np.frombuffer(self.text + bytes(8), dtype=np.uint8)
        breaks = (padded[:-8] == 32) | (padded[:-8] == 10)
        self.starts = np.flatnonzero(np.r_[True, breaks[:-1]] & (padded[:-8] != 10)) if self.text else np.zeros(0, int)
        self.bytes8 = np.lib.stride_tricks.sliding_window_view(padded, 8)
        keys = self._keys(self.starts)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _keys(self, at: np.ndarray) -> np.ndarray:
        return self.bytes8[at].view(">u8").ravel().astype(np.uint64)

    def find(self, block: _Block) -> Iterator[tuple[int, np.ndarray]]:
        """Each window of the block that occurs, with the numbers of the words where it starts."""
        lows = np.searchsorted(self.keys, block.low, side="left")
        highs = np.searchsorted(self.keys, block.high, side="right")
        for w in np.flatnonzero(highs > lows):
            window, found = block.windows[w], self.order[lows[w] : highs[w]]
            for depth in range(8, len(window), 8):
                rest = window[depth : depth + 8]
                at = self.starts[found] + depth
                fits = at + len(rest) <= len(self.text)
                found, at = found[fits], at[fits]
                want = np.frombuffer(rest, dtype=np.uint8)
                found = found[(self.bytes8[at, : len(rest)] == want).all(axis=1)]
                if not len(found):
                    break
            if len(found):
                yield int(w), found


def _longest_matches(block: _Block, found: list[tuple[int, np.ndarray]], first: np.ndarray) -> Iterator[tuple[int, dict]]:
    """(document, match) for the longest match of each item in each document, the leftmost of equally long ones.

    Windows that begin at consecutive words of an item and of a document are one longer match.
    """
    places = [(w, item, i, at) for w, at in found for item, i in block.places[w]]
    if not places:
        return
    sizes = [len(at) for *_, at in places]
    size, item, i = (np.repeat(column, sizes) for column in zip(*[(block.lengths[w], item, i) for w, item, i, _ in places]))
    at = np.concatenate([at for *_, at in places])
    doc = np.searchsorted(first, at, side="right") - 1
    order = np.lexsort((i, at - i, item, doc))
    size, item, i, at, doc = size[order], item[order], i[order], at[order], doc[order]
    goes_on = (np.diff(i) == 1) & (np.diff(at) == 1) & (np.diff(item) == 0) & (np.diff(doc) == 0)
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    ends = np.r_[starts[1:], len(at)] - 1
    n_words = i[ends] - i[starts] + size[ends]
    best: dict[tuple[int, int], dict] = {}
    for k in np.lexsort((at[starts], -n_words)):
        start = starts[k]
        item_id = block.ids[item[start]]
        if item_id is not None and (doc[start], item_id) not in best:
            best[doc[start], item_id] = {
                "item_id": item_id, "item_word": int(i[start]), "first_word": int(at[start] - first[doc[start]]),
                "n_words": int(n_words[k]),
            }
    yield from ((doc, match) for (doc, _), match in best.items())


def _matches(shard: _Shard, blocks: Iterable[_Block]) -> tuple[list, list]:
    """Per document: the matched stretches as (first word, last word), and the longest match of each item."""
    total = int(shard.n_words.sum())
    first = np.concatenate([[0], np.cumsum(shard.n_words)])
    change = np.zeros(total + 1, dtype=np.int64)
    longest: list[dict[int, dict]] = [{} for _ in shard.n_words]
    for block in blocks:
        found = list(shard.find(block))
        for w, at in found:
            np.add.at(change, at, 1)
            np.add.at(change, at + block.lengths[w], -1)
        for doc, match in _longest_matches(block, found, first):
            own = longest[doc].setdefault(match["item_id"], match)
            # An id may have texts in several blocks.
            if (-match["n_words"], match["first_word"]) < (-own["n_words"], own["first_word"]):
                longest[doc][match["item_id"]] = match
    hit = np.cumsum(change[:-1]) > 0
    spans: list[list[dict]] = [[] for _ in shard.n_words]
    for doc in np.unique(np.searchsorted(first, np.flatnonzero(hit), side="right") - 1):
        own = np.diff(np.r_[0, hit[first[doc] : first[doc + 1]].astype(np.int8), 0])
        spans[doc] = [
            {"first_word": int(a), "last_word": int(b) - 1}
            for a, b in zip(np.flatnonzero(own == 1), np.flatnonzero(own == -1))
        ]
    return spans, [[own[item_id] for item_id in sorted(own)] for own in longest]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list:
    """The benchmark as broadcast blocks of bounded size, with its items dealt out by content."""
    items = ids_and_bytes(benchmark, id_col, text_col)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    if count > 1:
        items = stored(items, "benchmark")
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast([tuple(row) for row in items.filter(F.expr(f"pmod(xxhash64(text), {count}) = {i}")).collect()])
        for i in range(count)
    ]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every place where a document repeats ``window`` consecutive words of a benchmark item.

    An item with fewer words, but at least one, is searched as a whole. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Returns one row per input row: the id under its own name, ``n_words``, ``spans``
    (maximal matched stretches as first and last word number, from 0), ``items`` (ids of the
    items with a match, in order) and ``longest``: for each of these items its longest verbatim
    match, with the words where it starts in the item and in the document, and its number of
    words. Null and empty texts have no words; items with a null id are matched but not listed. An empty benchmark matches nothing.
    """
    shared = _blocks(benchmark, item_id_col, item_text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Several blocks are prepared anew for each shard, so that only one is held at a time.
        only = [_Block(shared[0].value, window)] if len(shared) == 1 else None
        for part in text_slices(batches):
            shard = _Shard(part.column("text").to_pylist())
            spans, longest = _matches(shard, only or (_Block(s.value, window) for s in shared))
            yield pa.record_batch(
                [
                    part.column("id"),
                    pa.array(shard.n_words),
                    pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())]))),
                    pa.array([[match["item_id"] for match in own] for own in longest], pa.list_(pa.int64())),
                    pa.array(longest, pa.list_(pa.struct([(name, pa.int64()) for name in MATCH]))),
                ],
                names=["id", "n_words", "spans", "items", "longest"],
            )

    match = ", ".join(f"{name}: long" for name in MATCH)
    schema = (
        "id long, n_words long, spans array<struct<first_word: long, last_word: long>>, items array<long>, "
        f"longest array<struct<{match}>>"
    )
    return ids_and_bytes(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that repeat no benchmark passage."""
    shared = _blocks(benchmark, "item_id", "text")

    def wanted() -> Callable[[pa.Array], np.ndarray]:
        only = [_Block(shared[0].value, window)] if len(shared) == 1 else None

        def clean(texts: pa.Array) -> np.ndarray:
            spans, _ = _matches(_Shard(texts.to_pylist()), only or (_Block(s.value, window) for s in shared))
            return np.array([not own for own in spans], dtype=bool)

        return clean

    return keep_texts(docs, wanted)
