"""The languages of a document, as a mixture found by expectation-maximisation.

Byte triples are counted for every language over all labelled documents, which
gives each word a likelihood under each language. A document is then taken as a
mixture: its languages' proportions are estimated by expectation-maximisation
over its words, and the smallest set of languages that explains it is selected by
likelihood with a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import SLICE_BYTES, joined_bytes, text_bytes_of, text_slices

BINS = 1 << 16
# A text's shares are settled once a round changes none of them by more than this.
SETTLED = 1e-3
UNDETERMINED = "und"
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def _triples(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bin of the triple that starts at each byte; bin ``BINS`` where the text ends before it does."""
    wide = np.concatenate([_LOWER[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    bins = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
    for back in (1, 2):
        last = ends[1:] - back
        bins[last[last >= ends[:-1]]] = BINS
    return bins


@dataclass
class LanguageModel:
    """Log-likelihood of every triple bin under each of ``names``; a last column of zeros for no triple."""

    names: list[str]
    log_p: np.ndarray


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count the triples of all documents with a language. The result grows with the languages only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            data, ends = joined_bytes(part.column("text"))
            bins = _triples(data, ends)
            langs = part.column("lang").to_pylist()
            names = sorted(set(langs))
            codes = np.repeat(np.searchsorted(names, langs), np.diff(ends)) * (BINS + 1)
            counts = np.bincount(codes + bins, minlength=len(names) * (BINS + 1)).reshape(-1, BINS + 1)
            for name, own in zip(names, counts):
                totals[name] = totals.get(name, 0) + own[:BINS]
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                names=["lang", "bin", "n"],
            )

    rows = (
        docs.select(F.col(lang_col).cast("string").alias("lang"), text_bytes_of(text_col).alias("text"))
        .filter("lang IS NOT NULL")
        .mapInArrow(run, "lang string, bin long, n long")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    )
    langs = rows["lang"].to_pylist()
    names = sorted(set(langs))
    counts = np.zeros((len(names), BINS))
    if names:
        counts[np.searchsorted(names, langs), rows["bin"].to_numpy()] = rows["n"].to_numpy()
    log_p = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BINS))
    return LanguageModel(names, np.column_stack([log_p, np.zeros(len(names))]).astype(np.float32))


def _mixtures(model: LanguageModel, data: np.ndarray, ends: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages in each text, and which of them are selected. No text may be empty."""
    bins = _triples(data, ends)
    blank = data <= 32
    starts = np.union1d(np.flatnonzero(~blank & np.r_[True, blank[:-1]]), ends[:-1])
    scores = np.column_stack([np.add.reduceat(row[bins], starts) for row in model.log_p])
    top = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - top)
    first = np.searchsorted(starts, ends[:-1])
    words = np.diff(np.r_[first, len(starts)])
    shares = np.full((len(words), len(model.names)), 1 / len(model.names), dtype=np.float32)
    moving = np.ones(len(words), dtype=bool)
    while moving.any():
        own = likely * np.repeat(shares, words, axis=0)
        own /= np.maximum(own.sum(axis=1, keepdims=True), 1e-30)
        after = np.where(moving[:, None], np.add.reduceat(own, first, axis=0) / words[:, None], shares)
        moving = np.abs(after - shares).max(axis=1) > SETTLED
        shares = after
    # Nested sets of the most frequent languages, from one upwards, while a further one pays for itself.
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, size = np.full(len(words), -np.inf), np.ones(len(words), dtype=np.int64)
    for k in range(1, len(model.names) + 1):
        part = np.where(rank < k, shares + 1e-9, 0)
        part /= part.sum(axis=1, keepdims=True)
        fit = np.log(np.maximum((likely * np.repeat(part, words, axis=0)).sum(axis=1), 1e-30))
        value = np.add.reduceat(fit, first) - penalty * k * np.log(words + 1)
        better = value > best
        if not better.any():
            break
        best[better], size[better] = value[better], k
    return shares, rank < size[:, None]


def document_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the languages of whole texts.

    Returns one row per input row: the id under its own name, ``languages`` (the
    selected languages with their share of the words, largest first), ``lang_pred``
    (the first of them) and ``score`` (its share). A text that is null or has no letter,
    or a model without languages, gives no languages, ``und`` and a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = SLICE_BYTES * 4 // max(4, len(model.names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = shared.value
        for part in text_slices(batches, limit=limit):
            found: list[list[dict]] = [[] for _ in range(part.num_rows)]
            rows = np.flatnonzero(part.column("spoken").to_numpy(zero_copy_only=False)) if known.names else np.zeros(0, int)
            if len(rows):
                data, ends = joined_bytes(part.column("text").take(pa.array(rows)))
                shares, chosen = _mixtures(known, data, ends, penalty)
                for row, own, keep in zip(rows, shares, chosen):
                    order = np.argsort(-own, kind="stable")
                    found[row] = [{"lang": known.names[i], "share": float(own[i])} for i in order if keep[i]]
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.record_batch([part.column("id"), pa.array(found, kind)], names=["id", "languages"])

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        text_bytes_of(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("spoken"),
    )
    first = F.try_element_at("languages", F.lit(1))
    return texts.mapInArrow(run, "id long, languages array<struct<lang: string, share: double>>").select(
        F.col("id").alias(id_col),
        "languages",
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.least(F.coalesce(first["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
