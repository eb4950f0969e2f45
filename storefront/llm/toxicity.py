"""Toxicity of documents by two Kneser-Ney models, of toxic and of ordinary text.

Both models predict every byte of a word from up to ``DEPTH`` bytes before it in the
word. Where a class has not seen these often enough, it falls back to how many different
words of either class continue in that way. These shared backoff counts keep rare
words from counting for or against a class, while rare forms of a known expression
still count. A document is judged by the length-normalised difference of the two
log-likelihoods, over all of it and in its most toxic passage, and a small
logistic fit on labelled documents that the models have not seen turns this into
a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, stored, text_slices
from storefront.llm.contamination import words_of

# Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 8000
# Bytes of context within a word that the classes count, and that the shared backoff counts.
DEPTH, BACKOFF = 12, 3
# Further on in a word than DEPTH, the longest known of these contexts counts.
LATER = (12, 9, 6, 3, 0)
DISCOUNT = 0.75
PASSAGE_WORDS = 20
_MEMORY_WORDS = 1_000_000


@dataclass
class WordEvidence:
    """log P(word | toxic) - log P(word | ordinary), remembered for words and byte strings met before.

    ``contexts`` maps the beginning of words, and byte strings inside words, to how
    often toxic and ordinary text has them, and in how many ways each continues them;
    ``continuations`` maps short byte strings to in how many different words they occur.
    """

    contexts: dict[bytes, tuple[int, int, int, int]]
    continuations: dict[bytes, int]
    followers: dict[bytes, tuple[int, int]] = field(default_factory=dict)
    known: dict[bytes, float] = field(default_factory=dict)
    shares: dict[bytes, float] = field(default_factory=dict)

    @classmethod
    def learn(cls, words: list[bytes], toxic: list[int], ordinary: list[int]) -> WordEvidence:
        rows = sorted((b"\n" + w + b" ", t, o) for w, t, o in zip(words, toxic, ordinary))
        continuations: Counter = Counter()
        for word, _, _ in rows:
            for end in range(2, len(word) + 1):
                continuations.update(word[start:end] for start in range(max(0, end - 1 - BACKOFF), end))
        contexts: dict[bytes, tuple[int, int, int, int]] = {}
        ways: dict[bytes, tuple[int, int]] = {}
        for length in range(DEPTH + 1, 0, -1):
            above: dict[bytes, tuple[int, int]] = {}
            for start, own in groupby((row for row in rows if len(row[0]) >= length), key=lambda row: row[0][:length]):
                t = o = 0
                for _, more_t, more_o in own:
                    t, o = t + more_t, o + more_o
                a, b = above.get(start[:-1], (0, 0))
                above[start[:-1]] = (a + (t > 0), b + (o > 0))
                # A beginning met once says nothing; it is left to the shared backoff.
                if t + o > 1:
                    contexts[start] = (t, ways.get(start, (0, 0))[0], o, ways.get(start, (0, 0))[1])
            ways = above
        # Further on in a long word, the context is the last bytes instead of the whole beginning. These are counted
        # in words of every length, so an expression that stands alone in one text is known inside a long word of another.
        later: dict[bytes, tuple[int, int]] = {}
        for word, t, o in rows:
            for end in range(1, len(word)):
                for length in LATER:
                    if length < end:
                        part = word[end - length : end + 1]
                        a, b = later.get(part, (0, 0))
                        later[part] = (a + t, b + o)
        totals: dict[bytes, tuple[int, int, int, int]] = {}
        for part, (t, o) in later.items():
            a, ways_a, b, ways_b = totals.get(part[:-1], (0, 0, 0, 0))
            totals[part[:-1]] = (a + t, ways_a + (t > 0), b + o, ways_b + (o > 0))
        contexts.update((part, own) for part, own in totals.items() if own[0] + own[2] > 1)
        contexts.update((part, (t, 0, o, 0)) for part, (t, o) in later.items() if t + o > 1)
        followers: dict[bytes, tuple[int, int]] = {}
        for part, n in continuations.items():
            total, kinds = followers.get(part[:-1], (0, 0))
            followers[part[:-1]] = (total + n, kinds + 1)
        return cls(contexts, dict(continuations), followers)

    def _shared(self, part: bytes) -> float:
        """The shared chance of the last byte of ``part`` after the others."""
        p = self.shares.get(part)
        if p is not None:
            return p
        context, byte, p = part[:-1], part[-1:], 1 / 256
        for start in range(len(context), -1, -1):
            total, kinds = self.followers.get(context[start:], (0, 0))
            if not total:
                break
            seen = self.continuations.get(context[start:] + byte, 0)
            p = (max(seen - DISCOUNT, 0) + DISCOUNT * kinds * p) / total
        if len(self.shares) >= _MEMORY_WORDS:
            self.shares.clear()
        self.shares[part] = p
        return p

    def of(self, word: bytes) -> float:
        evidence = self.known.get(word)
        if evidence is not None:
            return evidence
        whole, evidence = b"\n" + word + b" ", 0.0
        for end in range(1, len(whole)):
            starts = (0,) if end <= DEPTH else (end - length for length in LATER)
            start = next((start for start in starts if whole[start:end] in self.contexts), None)
            if start is None:
                continue
            t, ways_t, o, ways_o = self.contexts[whole[start:end]]
            next_t, _, next_o, _ = self.contexts.get(whole[start : end + 1], (0, 0, 0, 0))
            p = self._shared(whole[max(0, end - BACKOFF) : end + 1])
            p_t = (max(next_t - DISCOUNT, 0) + DISCOUNT * ways_t * p) / t if t else p
            p_o = (max(next_o - DISCOUNT, 0) + DISCOUNT * ways_o * p) / o if o else p
            evidence += math.log(p_t / p_o)
        if len(self.known) >= _MEMORY_WORDS:
            self.known.clear()
        self.known[word] = evidence
        return evidence

    def features(self, text: bytes) -> list[float]:
        """The most toxic passage, the strong evidence per word and in all, and the length."""
        known = self.known
        own = np.array([known[word] if word in known else self.of(word) for word in words_of(text)] or [0.0])
        sums = np.concatenate([[0.0], np.cumsum(own)])
        span = min(len(own), PASSAGE_WORDS)
        strong = np.maximum(own - 2, 0)
        return [
            float((sums[span:] - sums[:-span]).max()) / PASSAGE_WORDS,
            float(strong.mean()) * 10,
            math.log1p(float(strong.sum())),
            math.log1p(len(own)) / 5,
        ]


@dataclass
class ToxicityModel:
    evidence: WordEvidence
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        rows = np.array([[*self.evidence.features(text), 1.0] for text in texts]).reshape(-1, 5)
        return 0.5 * (1 + np.tanh(rows @ self.weights / 2))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton's method with a small penalty, which keeps separable labels finite. Without labels, all chances are near 0."""
    if not len(labels):
        return np.r_[np.zeros(features.shape[1]), -50.0]
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 0.5 * (1 + np.tanh(rows @ weights / 2))
        slope = rows.T @ (p - labels) + 0.01 * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    learnt: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents for which ``learnt`` is true.

    One half of them teaches the two language models, the other half the final
    probability. Null labels are left out. Without labelled documents every score is near 0.
    """
    chosen = (
        labels.filter(learnt).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .filter("id IS NOT NULL AND toxic IS NOT NULL")
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows)
    )
    # The sample has a fixed size, so it can go to every task while the texts stay in place.
    sample = stored(ids_and_bytes(docs, id_col, text_col).join(F.broadcast(chosen), "id"), "toxicity-sample")
    teaches = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                counts[toxic > 0].update(words_of(text))
            for toxic, own in enumerate(counts):
                n = pa.array(own.values(), pa.int64())
                none = pa.array(np.zeros(len(own), np.int64))
                columns = [pa.array(own.keys(), pa.binary()), *((none, n) if toxic else (n, none))]
                yield pa.record_batch(columns, names=["word", "ordinary", "toxic"])

    words = (
        sample.filter(teaches).mapInArrow(count, "word binary, ordinary long, toxic long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    )
    evidence = WordEvidence.learn(*(words[name].to_pylist() for name in ("word", "toxic", "ordinary")))
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [shared.value.features(text) for text in part.column("text").to_pylist()]
            kind = pa.list_(pa.float64())
            yield pa.record_batch([part.column("toxic"), pa.array(rows, kind)], names=["toxic", "features"])

    rest = sample.filter(~teaches).mapInArrow(measure, "toxic int, features array<double>").toArrow()
    features = np.array(rest["features"].to_pylist()).reshape(-1, 4)
    return ToxicityModel(evidence, _fit_logistic(features, (rest["toxic"].to_numpy() > 0).astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each whole text is toxic: one row per input row, the id under its own name and ``score``.

    Null and empty texts are scored as texts without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = shared.value.score(part.column("text").to_pylist())
            yield pa.record_batch([part.column("id"), pa.array(scores)], names=["id", "score"])

    return ids_and_bytes(docs, id_col, text_col).mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
