"""Document quality as an ordinal grade, learnt from rated documents.

A document becomes a vector of hashed byte triples. One set of weights, shared
by all grades, gives its latent quality; ordered thresholds cut that scale into
grades (a cumulative-link model): P(grade > k) = sigmoid(quality - threshold_k).
From these follow the expected grade and the chance of at least a given grade,
which serves to select documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import ids_and_bytes, joined_bytes, keep_texts, text_slices

BINS = 4096
# Rated documents that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 6000


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the hashed triples' shares, and how varied the triples are."""
    data, ends = joined_bytes(column)
    wide = data.astype(np.uint32)
    triples = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(20)
    rows = np.zeros((len(column), BINS + 2), dtype=np.float32)
    for row, start, end in zip(rows, ends[:-1], ends[1:]):
        n = end - start - 2
        if n > 0:
            counts = np.bincount(triples[start : start + n], minlength=BINS)
            row[:BINS] = np.sqrt(counts / n)
            row[BINS] = np.count_nonzero(counts) / min(n, BINS)
            row[BINS + 1] = np.log1p(n) / 10
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Shared weights and the ordered thresholds between ``grades``."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray) -> np.ndarray:
        """P(grade > grades[k]) for each row and each k but the last."""
        return _sigmoid((features @ self.weights)[:, None] - self.thresholds)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-5, steps: int = 400) -> OrdinalModel:
    """Maximum likelihood by accelerated gradient steps. With one grade only, every document gets it."""
    levels = np.unique(grades)
    width = features.shape[1]
    if len(levels) < 2:
        return OrdinalModel([int(g) for g in levels] or [0], np.zeros(width, np.float32), np.zeros(0))
    rank = np.searchsorted(levels, grades)
    shares = np.array([(rank > k).mean() for k in range(len(levels) - 1)])
    # The point holds the weights, then the thresholds; the first guess fits the grades' shares.
    point = np.concatenate([np.zeros(width), np.log((1 - shares) / shares)])
    rate = 1 / (0.5 * float(np.mean((features**2).sum(axis=1)) + 1) + penalty)
    ahead, momentum = point.copy(), 1.0
    edge = np.array([np.inf])
    for _ in range(steps):
        quality = features @ ahead[:width].astype(np.float32)
        limits = np.concatenate([-edge, ahead[width:], edge])
        # A row of rank r lies between limits r and r + 1; the slope of its loss is 1 - F(low) - F(high).
        high, low = _sigmoid(limits[rank + 1] - quality), _sigmoid(limits[rank] - quality)
        slope = 1 - high - low
        gap = np.maximum(high - low, 1e-9)
        grow = np.zeros(len(levels) + 1)
        np.add.at(grow, rank + 1, -high * (1 - high) / gap)
        np.add.at(grow, rank, low * (1 - low) / gap)
        gradient = np.concatenate([features.T @ slope.astype(np.float32), grow[1:-1]]) / len(features)
        gradient[:width] += penalty * ahead[:width]
        after = ahead - rate * gradient
        after[width:] = np.maximum.accumulate(after[width:])
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = after + (momentum - 1) / faster * (after - point)
        ahead[width:] = np.maximum.accumulate(ahead[width:])
        point, momentum = after, faster
    return OrdinalModel([int(g) for g in levels], point[:width].astype(np.float32), point[width:])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents; rows without a grade or text are left out."""
    rated = (
        ratings.select(F.col(id_col).alias("id"), grade.cast("int").alias("grade"))
        .filter("id IS NOT NULL AND grade IS NOT NULL")
        .orderBy(F.xxhash64("id"), "id", "grade").limit(sample_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            packed = [row.tobytes() for row in text_features(part.column("text"))]
            yield pa.record_batch([part.column("grade"), pa.array(packed, pa.binary())], names=["grade", "features"])

    # The sample has a fixed size, so it can go to every task while the texts stay in place.
    texts = ids_and_bytes(docs, id_col, text_col).filter("octet_length(text) > 2")
    rows = texts.join(F.broadcast(rated), "id").mapInArrow(run, "grade int, features binary").toArrow()
    features = np.frombuffer(joined_bytes(rows["features"].combine_chunks())[0].tobytes() if len(rows) else b"", np.float32)
    return fit_ordinal(features.reshape(-1, BINS + 2), rows["grade"].to_numpy())


def _chances(model: OrdinalModel, texts: pa.Array) -> np.ndarray:
    """The chance that each text reaches each grade, and a last column of zeros."""
    above = model.above(text_features(texts))
    reached = np.column_stack([np.ones(len(above)), above, np.zeros(len(above))])
    reached[np.diff(joined_bytes(texts)[1]) == 0, 1:] = 0
    return reached


def grade_documents(
    docs: DataFrame, model: OrdinalModel, at_least: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Grade every whole text.

    Returns one row per input row: the id under its own name, ``expected_grade`` and
    ``p_at_least``, the chance that the grade is ``at_least`` or higher. Null and empty
    texts carry no evidence: they get the lowest grade with certainty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: OrdinalModel = shared.value
        grades = np.array(fitted.grades)
        wanted = int(np.searchsorted(grades, at_least))
        for part in text_slices(batches):
            reached = _chances(fitted, part.column("text"))
            expected = grades[0] + reached[:, 1:-1] @ np.diff(grades)
            yield pa.record_batch(
                [part.column("id"), pa.array(expected), pa.array(reached[:, wanted])],
                names=["id", "expected_grade", "p_at_least"],
            )

    schema = "id long, expected_grade double, p_at_least double"
    return ids_and_bytes(docs, id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, model: OrdinalModel, at_least: int, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that probably reach the grade ``at_least``.

    Null and empty texts are dropped. A model that has seen no grade below ``at_least``, or none
    from there on, can't tell texts apart: then all rows stay.
    """
    if not min(model.grades) < at_least <= max(model.grades):
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def wanted() -> Callable[[pa.Array], np.ndarray]:
        grade = int(np.searchsorted(shared.value.grades, at_least))
        return lambda texts: _chances(shared.value, texts)[:, grade] >= least_chance

    return keep_texts(docs, wanted)
