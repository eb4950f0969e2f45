"""Language-model scores of documents by prediction by partial matching over bytes.

A text is its words in lower case, joined by blanks and closed by a line end. Each byte is
predicted from the ``ORDER`` bytes before it, across words, by a trie of what followed
these bytes in the documents learnt from. A byte that never followed them escapes to the
next shorter context, where the bytes that the longer one has ruled out are excluded.

A prediction depends on nothing but the context and the byte. So the trie is never walked
for a document: each different stretch of context and byte in the corpus is counted and
valued once, and a document adds up the values of its own. The whole trie is kept,
however large it grows. It is valued in tasks dealt out by the last bytes of the contexts,
and the values go to the documents in blocks of bounded size, one scan for each block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, shuffle_parts, stored, text_bytes_of, text_slices

# Bytes of context. With the predicted byte and a length mark, a trie node ("gram") fits a 64-bit integer.
ORDER = 6
# Trie nodes of up to this many bytes go to every task: at most 256 + 256 ** 2 + 256 ** 3 of them.
SHARED_BYTES = 3
# Values that travel to every task at once.
BLOCK_GRAMS = 8_000_000
# Tokens whose counts travel to every task: the most frequent ones of up to 64 bytes.
SHARED_TOKENS = 400_000
END = b"\n"
_COUNTER_TOKENS = 1_000_000
_COUNTER_GRAMS = 4_000_000
# Text, and rows of the trie, that a task handles at once.
_TEXT_BYTES, _TRIE_ROWS = 2 << 20, 1_000_000
_FULL = ORDER + 1 << 56

# A document's sums over shared tokens, or one other token of it with the times it occurs.
_PART = pa.schema(
    [
        ("row", pa.int64()), ("id", pa.int64()), ("token", pa.binary()), ("times", pa.int64()),
        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
    ]
)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` bytes before it, packed, and how many each text has.

    Line ends stand before the first byte of a text.
    """
    spelt = [b" ".join(text.lower().split()) for text in texts]
    sizes = np.array([len(text) + 1 for text in spelt], dtype=np.int64)
    lead = END * ORDER
    data = np.frombuffer(b"".join([b"\0", *(lead + text + END for text in spelt)]), dtype=np.uint8)
    packed = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(">i8").ravel().astype(np.int64)
    # Windows that end inside a lead predict nothing.
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * ORDER + ORDER, sizes) if len(sizes) else first[:0]
    return packed[at - ORDER] & ((1 << 56) - 1) | _FULL, sizes


def _last_bytes(grams: np.ndarray, length: int) -> np.ndarray:
    """The grams cut to their last ``length`` bytes; none may be shorter."""
    return grams & ((1 << 8 * length) - 1) | length << 56


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different gram with the sum of its counts."""
    keys, inverse = np.unique(np.concatenate(grams), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate(counts), len(keys)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram of the texts occurs in those learnt from."""
    grams, counts = [], []

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in _added(grams, counts)], names=["gram", "n"])

    for part in text_slices(batches, limit=_TEXT_BYTES):
        for learnt in (True, False):
            texts = part.filter(pa.array(part.column("learnt").to_numpy(zero_copy_only=False) == learnt)).column("text")
            if len(texts):
                keys, n = np.unique(_grams(texts.to_pylist())[0], return_counts=True)
                grams.append(keys)
                counts.append(n * learnt)
        if sum(map(len, grams)) > _COUNTER_GRAMS:
            grams[:], counts[:] = ([column] for column in _added(grams, counts))
            if len(grams[0]) > _COUNTER_GRAMS // 2:
                yield counted()
                grams, counts = [], []
    if grams:
        yield counted()


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the greatest ``n``, at most ``limit``, cut off by a short histogram of ``n``."""
    sized = counts.withColumn("size", F.floor(F.log2("n") * 8))
    total, least = 0, None
    for row in sorted(sized.groupBy("size").agg(F.count("*").alias("rows")).collect(), reverse=True):
        total += row.rows
        if total > limit:
            break
        least = row.size
    return sized.filter(F.col("size") >= F.lit(least)).drop("size")


@dataclass
class ByteTrie:
    """Contexts with their totals, and the counts of the bytes after them, in sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> ByteTrie:
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        length = grams >> 56
        # A node's context drops its last byte; the node's shorter form drops its first.
        contexts = (grams & ((1 << 56) - 1)) >> 8 | (length - 1) << 56
        shorter = (grams & ((1 << np.maximum(8 * (length - 1), 0)) - 1)) | (length - 1) << 56
        at = np.minimum(np.searchsorted(grams, shorter), max(0, len(grams) - 1))
        below = np.where(length > 1, counts[at], 0.0) if len(grams) else counts
        known, inverse = np.unique(contexts, return_inverse=True)
        add = lambda weights: np.bincount(inverse, weights, minlength=len(known))
        return cls(grams, counts, known, add(counts), add(np.ones(len(grams))), add(below))

    @staticmethod
    def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(sorted_keys, keys), max(0, len(sorted_keys) - 1))
        return at, (sorted_keys[at] == keys if len(sorted_keys) else np.zeros(len(keys), bool))

    def log10_bytes(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the others."""
        out = np.zeros(len(grams))
        left = np.arange(len(out))
        # What the longer context has ruled out: its bytes' counts here, and how many bytes.
        ruled, kinds = np.zeros(len(out)), np.zeros(len(out))
        for length in range(ORDER + 1, 0, -1):
            there = np.flatnonzero(grams[left] >> 56 >= length)
            own = _last_bytes(grams[left[there]], length)
            at, known = self._find(self.contexts, (own & ((1 << 56) - 1)) >> 8 | (length - 1) << 56)
            there, at, own = there[known], at[known], own[known]
            rows = left[there]
            total = self.totals[at] - ruled[rows]
            fresh = self.kinds[at] - kinds[rows]
            node, seen = self._find(self.grams, own)
            usable = fresh > 0
            hit = seen & usable
            out[rows[hit]] += np.log10((self.counts[node[hit]] - 0.5) / total[hit])
            miss = ~seen & usable
            out[rows[miss]] += np.log10(0.5 * fresh[miss] / total[miss])
            ruled[rows], kinds[rows] = self.excluded[at], self.kinds[at]
            left = np.delete(left, there[hit])
        # Below the empty context, all bytes that never occurred are equally likely.
        out[left] -= np.log10(np.maximum(256 - kinds[left], 1))
        return out


def _nodes(grams: np.ndarray, counts: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """The trie's nodes of the given lengths, from grams at least as long."""
    levels = [_added([_last_bytes(grams, length)], [counts]) for length in lengths]
    return tuple(np.concatenate(side) for side in zip(*levels))


def _context_end(gram: Column) -> Column:
    """The last bytes of a gram's context: all nodes longer than the shared ones are counted among grams that agree in them."""
    return F.shiftright(gram, 8).bitwiseAND(F.lit((1 << 8 * SHARED_BYTES) - 1))


def value_grams(grams: DataFrame) -> DataFrame:
    """The log10 probability ``value`` of the last byte of every ``gram`` after the others, from their counts ``n``."""
    learnt = grams.filter("n > 0")
    ends = learnt.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * SHARED_BYTES) - 1)).alias("gram")).agg(F.sum("n").alias("n"))
    short = ends.toArrow()
    nodes = _nodes(short["gram"].to_numpy(), short["n"].to_numpy(), range(1, SHARED_BYTES + 1))
    shared = grams.sparkSession.sparkContext.broadcast(nodes)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _whole_contexts(batches):
            seen = counts > 0
            own = _nodes(keys[seen], counts[seen], range(SHARED_BYTES + 1, ORDER + 2))
            trie = ByteTrie.build(*(np.concatenate(side) for side in zip(shared.value, own)))
            yield pa.record_batch([pa.array(keys), pa.array(trie.log10_bytes(keys))], names=["gram", "value"])

    dealt = grams.select("gram", "n", _context_end(F.col("gram")).alias("context"))
    return (
        dealt.repartition(shuffle_parts(grams.sparkSession), "context").sortWithinPartitions("context")
        .mapInArrow(look_up, "gram long, value double")
    )


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts of about ``_TRIE_ROWS`` rows, cut only between different ends of contexts."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        waiting.append([column.to_numpy() for column in batch.columns])
        if sum(len(columns[0]) for columns in waiting) > _TRIE_ROWS:
            whole = [np.concatenate(side) for side in zip(*waiting)]
            cut = int(np.searchsorted(whole[2], whole[2][-1]))
            if cut:
                yield whole[0][:cut], whole[1][:cut]
            waiting = [[column[cut:] for column in whole]]
    if waiting:
        keys, counts, _ = (np.concatenate(side) for side in zip(*waiting))
        yield keys, counts


def _code_lengths(numbered: DataFrame, values: DataFrame) -> DataFrame:
    """``row``, ``id`` and ``score``, the sum of the values of a text's grams, in one row per block of values."""
    spark = numbered.sparkSession
    blocks = max(1, -(-values.count() // BLOCK_GRAMS))

    def scan(block: int) -> DataFrame:
        own = values.filter(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block).orderBy("gram").toArrow()
        shared = spark.sparkContext.broadcast((own["gram"].to_numpy(), own["value"].to_numpy()))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, value = shared.value
            for part in text_slices(batches, limit=_TEXT_BYTES):
                grams, sizes = _grams(part.column("text").to_pylist())
                asked, inverse = np.unique(grams, return_inverse=True)
                at = np.minimum(np.searchsorted(known, asked), max(0, len(known) - 1))
                found = np.where(known[at] == asked, value[at], 0.0) if len(known) else np.zeros(len(asked))
                sums = np.add.reduceat(found[inverse], np.cumsum(sizes) - sizes)
                yield pa.record_batch([part.column("row"), part.column("id"), pa.array(sums)], names=["row", "id", "score"])

        return numbered.select("row", "id", "text").mapInArrow(add_up, "row long, id long, score double")

    scans = [scan(block) for block in range(blocks)]
    return reduce(DataFrame.unionAll, scans)


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _token_table(texts: DataFrame) -> DataFrame:
    """Every distinct token of the texts with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["token", "n"])

        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                counts.update(_tokens(text))
            if len(counts) > _COUNTER_TOKENS:
                yield counted()
                counts.clear()
        yield counted()

    return texts.mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, learnt: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents by a model of those for which ``learnt`` is true.

    A-Z are lower-cased; a word is a run without ASCII white space. Returns one row per
    input row: the id under its own name, ``n_tokens`` (words and one end), ``n_known``
    (those that the learnt documents have), ``train_tokens`` (tokens learnt from),
    ``base_score`` (log10 probability by add-one token frequencies) and ``score`` (log10
    probability by the model above). Null and empty texts consist of the end alone. With
    nothing to learn from, all bytes are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes_of(text_col).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    counted = stored(_token_table(texts.filter("learnt").select("text")), "tokens")
    train_tokens, types = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = stored(
        texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "contexts"
    )
    values = stored(value_grams(grams), "context-values")

    frequent = _most_frequent(counted.filter("octet_length(token) <= 64"), SHARED_TOKENS).toArrow()
    shared = spark.sparkContext.broadcast((frequent["token"].to_pylist(), np.log10(frequent["n"].to_numpy() + 1.0)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = dict(zip(*shared.value))
        for part in text_slices(batches):
            rows: list[tuple] = []
            for doc_id, text, key in zip(*(column.to_pylist() for column in part.columns)):
                own = _tokens(text)
                known = [base[token] for token in own if token in base]
                # A token never holds a blank, so this row's key meets no token in the join.
                rows.append((key, doc_id, b" %d" % key, 0, len(own), len(known), sum(known)))
                if len(known) < len(own):
                    times = Counter(token for token in own if token not in base)
                    rows.extend((key, doc_id, token, n, 0, 0, 0.0) for token, n in times.items())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _PART.types)], schema=_PART)

    numbered = ids_and_bytes(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    parts = numbered.mapInArrow(
        add_up, "row long, id long, token binary, times long, n_tokens long, n_known long, base double"
    )
    zero = F.lit(0).cast("long")
    tokens = parts.join(counted.withColumnRenamed("n", "count"), "token", "left").select(
        "row", "id", "n_tokens",
        (F.col("n_known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.coalesce(F.col("times") * F.log10(F.col("count") + 1), F.lit(0.0))).alias("base"),
        F.lit(0.0).alias("score"),
    )
    coded = _code_lengths(numbered, values).select(
        "row", "id", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base"), "score"
    )
    names = ("n_tokens", "n_known", "base", "score")
    summed = tokens.unionAll(coded).groupBy("row", "id").agg(*[F.sum(name).alias(name) for name in names])
    norm = float(np.log10(float(train_tokens + types + 1)))
    return summed.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score",
    )
