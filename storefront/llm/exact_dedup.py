"""Exact duplicates among texts, found with radix tries.

Texts are dealt out by length and content hash. Each task inserts the full
bytes of its texts into a compressed radix (Patricia) trie, so two texts end in
the same node only if every byte agrees. A terminal node holds the smallest and
the largest id and the number of its texts.

Tries are built twice: first where the texts are read, so that a text with
millions of copies crosses the network once per task, and again after the
exchange. A trie that outgrows its memory hands out its largest subtrees; what
they held is a partial result like any other and is merged by digest at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, shuffle_parts, text_bytes_of, text_slices

# Bytes of text that one task's trie may hold before it hands out subtrees.
TRIE_BYTES = 128 << 20

_PARTIAL = "text binary, smallest long, largest long, n long"
_ARROW = pa.schema([("text", pa.binary()), ("smallest", pa.int64()), ("largest", pa.int64()), ("n", pa.int64())])


def _common_length(a: bytes, b: bytes, start: int) -> int:
    """How many leading bytes ``a`` shares with ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("label", "children", "ids")

    def __init__(self, label: bytes, ids: list | None = None):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.ids = ids  # [smallest, largest, n] where a text ends


class RadixTrie:
    """Byte strings with the smallest id, largest id and number of the rows that have them."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.held = 0

    def insert(self, text: bytes, smallest: int | None, largest: int | None, n: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], [smallest, largest, n])
                self.held += len(text) - at + 200
                return
            if not text.startswith(child.label, at):
                shared = _common_length(child.label, text, at)
                upper = _Node(child.label[:shared])
                upper.children[child.label[shared]] = child
                child.label = child.label[shared:]
                node.children[text[at]] = child = upper
                self.held += 200
            node, at = child, at + len(child.label)
        if node.ids is None:
            node.ids = [smallest, largest, n]
            return
        ids = node.ids
        ids[0] = min((x for x in (ids[0], smallest) if x is not None), default=None)
        ids[1] = max((x for x in (ids[1], largest) if x is not None), default=None)
        ids[2] += n

    def shrink(self, limit: int) -> Iterator[tuple]:
        """Hand out the largest subtrees until at most ``limit`` bytes are held."""
        sizes = {key: _size(child) for key, child in self.root.children.items()}
        for key in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= limit:
                return
            self.held -= sizes[key]
            yield from _rows(self.root.children.pop(key))

    def rows(self) -> Iterator[tuple]:
        """(text, smallest id, largest id, n) of every distinct text."""
        yield from _rows(self.root)


def _size(node: _Node) -> int:
    total, stack = 0, [node]
    while stack:
        node = stack.pop()
        total += len(node.label) + 200
        stack.extend(node.children.values())
    return total


def _rows(node: _Node) -> Iterator[tuple]:
    stack = [(node, b"")]
    while stack:
        node, above = stack.pop()
        text = above + node.label
        if node.ids is not None:
            yield (text, *node.ids)
        stack.extend((child, text) for child in node.children.values())


def _record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[0]) + 24
        if size > 8 << 20:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), _ARROW.types)], schema=_ARROW)
            waiting, size = [], 0
    if waiting:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), _ARROW.types)], schema=_ARROW)


def _merge_in_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for part in text_slices(batches):
        for row in zip(*(column.to_pylist() for column in part.columns)):
            trie.insert(*row)
        if trie.held > TRIE_BYTES:
            yield from _record_batches(trie.shrink(TRIE_BYTES // 2))
    yield from _record_batches(trie.rows())


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct text: its SHA-256, smallest and largest id, and number of rows."""
    rows = ids_and_bytes(docs, id_col, text_col).select(
        "text", F.col("id").alias("smallest"), F.col("id").alias("largest"), F.lit(1).cast("long").alias("n")
    )
    here = rows.mapInArrow(_merge_in_trie, _PARTIAL)
    dealt = here.repartition(shuffle_parts(docs.sparkSession), F.octet_length("text"), F.xxhash64("text"))
    # The length is a key besides the digest so that joins on the digest alone exchange these rows
    # anew: only then can Spark split the members of a text with very many copies.
    return (
        dealt.mapInArrow(_merge_in_trie, _PARTIAL)
        .groupBy(F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("n_bytes"))
        .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.sum("n").alias("n"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """Group documents whose texts agree byte for byte, without changing the texts first.

    Returns one row per input row: the id under its own name, ``keep_id`` (the
    ``keep``: "largest" or "smallest" id of the group), ``group_size``, ``kept``
    and ``text_sha256``. A null text is the empty text. A null id is kept only in
    a group without any other id. Rows that repeat both id and text are the same
    document and are marked alike. An empty table gives an empty result; further
    columns of ``docs`` are ignored.
    """
    classes = _classes(docs, id_col, text_col).select("digest", F.col(keep).alias("keep_id"), "n")
    members = docs.select(F.col(id_col).alias("id"), F.sha2(text_bytes_of(text_col), 256).alias("digest"))
    return members.join(classes, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """One row of ``docs`` for each distinct text, all columns unchanged.

    It has the id that ``exact_duplicates`` keeps. Of several rows with this id and text,
    or without any id, one stays.
    """
    classes = _classes(docs, id_col, text_col).select(
        F.col("digest").alias("__digest"),
        F.coalesce(keep, F.lit(0)).alias("__id"),
        F.col(keep).isNull().alias("__no_id"),
    )
    keys = ["__digest", "__id", "__no_id"]
    marked = docs.withColumns(
        {
            "__digest": F.sha2(text_bytes_of(text_col), 256),
            "__id": F.coalesce(F.col(id_col).cast("long"), F.lit(0)),
            "__no_id": F.col(id_col).isNull(),
        }
    )
    # The join has already brought rows with equal keys together, so no further exchange is needed.
    return marked.join(classes, keys, "left_semi").dropDuplicates(keys).select(docs.columns)
