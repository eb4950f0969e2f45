"""Training-corpus pipeline: grade, deduplicate, decontaminate and encode a documents table.

Each stage takes (spark, docs, folder), works on everything its predecessor kept, and
returns a table; all but the last return the columns of ``documents``. ``folder`` holds
the tables ``documents``, ``labels`` and ``benchmark``.

Null and empty texts go with the poor ones. Without ratings no document is dropped as poor,
without benchmark items none as a leak, and an empty ``documents`` table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.llm import byte_bpe, contamination, exact_dedup, quality, simhash
from storefront.llm.arrow_text import stored
from storefront.llm.queries import quality_model


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is more likely sound than poor."""
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.drop_low_quality(docs, model, at_least=1)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the latest of all documents with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group within four fingerprint bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten or more words of a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left: ``doc_id`` and the packed ``token_ids``."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``, writing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
