"""Where the tokens of two tokenizers end together, and which of their tokens go with each other.

Both tokenizers cut the same bytes. The places where both have a token's end divide a text
into groups. They are found by diagonal run skipping: as long as tokens correspond one to
one, the ends of both sides agree at a fixed shift of the index, so whole stretches of
doubling length are compared at once. Where a stretch breaks off, the group at hand is
worked out end by end, which gives the next shift.

Neither tokenizer joins words, so every word starts a group, whatever stands around it. A
task lines up the words that are new to it, one behind the other, and a text's groups are
those of its words.

The last tokens of a group form a link. Links are counted over all texts first, from the
table of distinct words. One token of a link ends with the other, so there are no more
different links than the tokens of both vocabularies have endings, however many texts there
are. Their counts travel to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, read_bytes, text_slices

# A blank between two words, where both tokenizers start a new token.
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
# What pieces write for a blank.
_BLANK = "▁"
# Text handled at once: its tokens take many times as much memory.
_SLICE_BYTES = 1 << 20
# A task forgets the words it has seen once they are more than this.
_MEMORY_WORDS = 500_000
# Ids of the second tokenizer fit these many bits of a link's key.
_ID_BITS = 24


def default_tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@dataclass(frozen=True)
class _Aligned:
    """Tokens of words, one behind the other, and the groups that they form.

    ``a`` and ``b`` are the ids; ``n_a``, ``n_b`` and ``n_groups`` count them for every word; ``at_a``
    and ``at_b`` are the last places of each group, and ``links`` the keys of the tokens there.
    """

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    at_a: list[int]
    at_b: list[int]
    n_groups: np.ndarray
    links: np.ndarray

    def group_texts(self) -> list[str]:
        """The ids of each word's groups: a side's joined by commas, the sides by a bar, groups by semicolons."""
        names_a, names_b = (list(map(str, ids.tolist())) for ids in (self.a, self.b))
        groups, a, b = [], 0, 0
        for i, j in zip(self.at_a, self.at_b):
            if i == a and j == b:
                groups.append(f"{names_a[i]}|{names_b[j]}")
            else:
                groups.append(f"{','.join(names_a[a : i + 1])}|{','.join(names_b[b : j + 1])}")
            a, b = i + 1, j + 1
        ends = np.cumsum(self.n_groups).tolist()
        return [";".join(groups[start:end]) for start, end in zip([0, *ends], ends)]


class _Tokenizers:
    """Both tokenizers and the number of bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        if json.loads(byte_level)["pre_tokenizer"] != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True
        }:
            raise ValueError("the first tokenizer must split text as byte-level BPE does")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_buffer(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)

        spelt = [self.second.id_to_piece(i) for i in range(len(self.second))]
        if any(_BLANK in piece.lstrip(_BLANK) for piece in spelt) or self.second.normalize("ﬁ  x") != "▁ﬁ▁▁x":
            raise ValueError("the second tokenizer must neither join words nor change texts")
        # A byte-level vocabulary writes one character for each byte.
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        self.lengths_a = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.lengths_a[i] = len(token)
        self.lengths_b = np.array(
            [1 if self.second.is_byte(i) else len(piece.replace(_BLANK, " ").encode()) for i, piece in enumerate(spelt)]
        )

    def align(self, words: list[str]) -> _Aligned:
        """Encode words, each behind a blank, and find the groups of all of them."""
        first = [e.ids for e in self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)]
        second = self.second.encode(words, num_threads=1)
        a, b = (np.array(list(chain.from_iterable(ids)), dtype=np.int64) for ids in (first, second))
        n_a, n_b = (np.array(list(map(len, ids)), dtype=np.int64) for ids in (first, second))
        at_a, at_b = common_ends(np.cumsum(self.lengths_a[a]).tolist(), np.cumsum(self.lengths_b[b]).tolist())
        last = np.searchsorted(at_a, np.cumsum(n_a) - 1)
        return _Aligned(a, b, n_a, n_b, at_a, at_b, np.diff(last, prepend=-1), a[at_a] << _ID_BITS | b[at_b])


def words_of(text: bytes) -> list[str]:
    """The words of a text; none if it is not UTF-8 or has the sign that stands for a blank in pieces."""
    try:
        spelt = text.decode()
    except UnicodeDecodeError:
        return []
    return _WORD_BREAK.split(spelt) if spelt and _BLANK not in spelt else []


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """The indexes at which two rising lists hold the same value; their last values must be equal."""
    at_a: list[int] = []
    at_b: list[int] = []
    i = j = 0
    while i < len(ends_a):
        step = 1
        while step:
            run = ends_a[i : i + step]
            if run and run == ends_b[j : j + step]:
                at_a.extend(range(i, i + len(run)))
                at_b.extend(range(j, j + len(run)))
                i, j, step = i + len(run), j + len(run), step * 2
            else:
                # The stretch ends within this step: take what is left of it in halves, then stop.
                while step := step // 2:
                    run = ends_a[i : i + step]
                    if run and run == ends_b[j : j + step]:
                        at_a.extend(range(i, i + len(run)))
                        at_b.extend(range(j, j + len(run)))
                        i, j = i + len(run), j + len(run)
        if i == len(ends_a):
            break
        a, b = ends_a[i], ends_b[j]
        while a != b:
            if a < b:
                i += 1
                a = ends_a[i]
            else:
                j += 1
                b = ends_b[j]
        at_a.append(i)
        at_b.append(j)
        i, j = i + 1, j + 1
    return at_a, at_b


@dataclass(frozen=True)
class _LinkCounts:
    """All links by rising key: how often each occurs, and whether its second token has none more frequent."""

    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def _count_links(texts: DataFrame, files: Broadcast) -> _LinkCounts:
    """Count the links of all texts. Tasks add up words, then links, before these are shuffled."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                   names=["word", "n"])

        for part in text_slices(batches, limit=_SLICE_BYTES):
            counts.update(chain.from_iterable(map(words_of, part.column("text").to_pylist())))
            if len(counts) > _MEMORY_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _Tokenizers(*files.value)
        for part in text_slices(batches, "word", _SLICE_BYTES):
            aligned = tokenizers.align(part.column("word").to_pylist())
            links, place = np.unique(aligned.links, return_inverse=True)
            times = np.repeat(part.column("n").to_numpy(), aligned.n_groups)
            totals = np.zeros(len(links), dtype=np.int64)
            np.add.at(totals, place, times)
            yield pa.record_batch([pa.array(links), pa.array(totals)], names=["link", "n"])

    words = texts.mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    sums = words.mapInArrow(count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    keys, counts = sums.column("link").to_numpy(), sums.column("n").to_numpy()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    second = keys & ((1 << _ID_BITS) - 1)
    highest = np.zeros(second.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, second, counts)
    return _LinkCounts(keys, counts, (counts == highest[second]).astype(np.int64))


class _Words:
    """What a task knows of the words it has seen: a row of numbers and the text of the groups of each."""

    def __init__(self, tokenizers: _Tokenizers, known: _LinkCounts):
        self.tokenizers, self.known = tokenizers, known
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.zeros((0, 5), dtype=np.int64)

    def look_up(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, str]]:
        """Tokens of both sides, groups, best links and links' counts of every text; and its groups."""
        if len(self.rows) > _MEMORY_WORDS:
            self._forget()
        new = list(set(chain.from_iterable(texts)) - self.rows.keys())
        if new:
            aligned = self.tokenizers.align(new)
            place = np.searchsorted(self.known.keys, aligned.links)
            starts = np.cumsum(aligned.n_groups) - aligned.n_groups
            best, counts = (np.add.reduceat(of[place], starts) for of in (self.known.best, self.known.counts))
            fresh = np.column_stack([aligned.n_a, aligned.n_b, aligned.n_groups, best, counts])
            self.rows.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
            self.groups += aligned.group_texts()
            self.numbers = np.concatenate([self.numbers, fresh])
        for words in texts:
            rows = list(map(self.rows.__getitem__, words))
            yield self.numbers[rows].sum(axis=0), ";".join(map(self.groups.__getitem__, rows))


def align_tokens(
    docs: DataFrame, files: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level BPE (a tokenizers file) and a SentencePiece model (which adds a blank).

    Both encode whole texts behind one blank, with the strings of special tokens as plain text.
    Returns one row per input row: the id under its own name; ``n_a`` and ``n_b``, the tokens of each;
    ``n_groups`` and ``n_links`` (each group ends in one link, as no token is empty); ``n_best``, the
    links that are the most frequent ones of their second token in all texts, ties included;
    ``count_sum``, how often the text's links occur in all texts, summed over them; and ``groups``, the ids
    in order, as in ``12,7|5;3|9,4``.

    Texts that are null or empty, or whose tokens do not spell them (for a "▁" in them, or bytes that are
    not UTF-8), have no tokens: zeros and an empty ``groups``. Repeated rows each count. Empty tables give empty results; further columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(map(read_bytes, files or default_tokenizer_files())))
    texts = ids_and_bytes(docs, id_col, text_col)
    all_links = spark.sparkContext.broadcast(_count_links(texts.select("text"), shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(_Tokenizers(*shared.value), all_links.value)
        for part in text_slices(batches, limit=_SLICE_BYTES):
            numbers, groups = zip(*words.look_up(list(map(words_of, part.column("text").to_pylist()))))
            n_a, n_b, n_groups, best, total = map(pa.array, np.array(numbers, dtype=np.int64).T)
            columns = [part.column("id"), n_a, n_b, n_groups, n_groups, best, total, pa.array(groups, pa.string())]
            names = [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
            yield pa.record_batch(columns, names=names)

    counts = ", ".join(f"{name} long" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return texts.mapInArrow(run, f"`{id_col}` long, {counts}, groups string")
