"""Token counts per document through a cache of counts by content.

The cache is a table of (tokenizer digest, content digest, tokens). A document
whose content was counted before, by the same tokenizer, only joins its stored
count. The texts that miss are encoded once for each distinct content, however
many documents share it, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.arrow_text import read_bytes, shuffle_parts, text_bytes_of, text_slices

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
# A task remembers the counts of up to this many different words.
_MEMORY_WORDS = 1_000_000


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Counter:
    """Counts the tokens of texts whose tokenizer never joins text across white space.

    So a text has the tokens of its words, and each distinct word is encoded once.
    """

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        words = [text.split() for text in texts]
        if len(self.known) > _MEMORY_WORDS:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        spelt = [word.decode("utf-8", "replace") for word in new]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(spelt, add_special_tokens=False)):
            self.known[word] = len(encoding)
        return [sum(map(self.known.__getitem__, own)) for own in words]


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on each digest's first text only. The digests are forgotten now and then, to bound memory."""
    seen: set[str] = set()
    for batch in batches:
        digests = batch.column("digest").to_pylist()
        fresh = [i for i, digest in enumerate(digests) if digest not in seen and not seen.add(digest)]
        if fresh:
            yield batch.take(pa.array(np.array(fresh, dtype=np.int64)))
        if len(seen) > _MEMORY_WORDS:
            seen.clear()


def count_tokens(
    docs: DataFrame,
    cache_path: str,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens of whole texts, reusing and extending the cache at ``cache_path``.

    The tokenizer is a file of the tokenizers library that drops white space
    between words. No begin or end tokens are added; the strings of special tokens
    inside a text count as those tokens. The cache is a Parquet folder that is made
    on first use. Returns one row per input row: the id under its own name,
    ``n_bytes`` and ``n_tokens``. Null texts count as empty, with no tokens. One job at
    a time may extend a cache; repeated entries, as a repeated task may leave, do no harm.
    """
    spark = docs.sparkSession
    model = read_bytes(tokenizer_file or default_tokenizer_file())
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(shared.value)
        for part in text_slices(_first_of_each(batches)):
            counts = counter.count(part.column("text").to_pylist())
            yield pa.record_batch([part.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    texts = docs.select(F.sha2(text_bytes_of(text_col), 256).alias("digest"), text_bytes_of(text_col).alias("text"))
    stored = _read_cache(spark, cache_path).filter(F.col("tokenizer") == version).select("digest")
    misses = (
        texts.mapInArrow(_first_of_each, texts.schema)
        .repartition(shuffle_parts(spark), "digest")
        .join(stored, "digest", "left_anti")
        .mapInArrow(encode, "digest string, n_tokens long")
    )
    misses.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    # Grouped by both keys, the counts are exchanged anew for the join on the digest: only then
    # can Spark split the members of a text with very many copies.
    counts = (
        _read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
        .groupBy("tokenizer", "digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    members = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text_bytes_of(text_col)).cast("long").alias("n_bytes"),
        F.sha2(text_bytes_of(text_col), 256).alias("digest"),
    )
    return members.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
