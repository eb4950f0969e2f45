"""Helpers shared by the text operators: Arrow batches of texts, and tables kept between steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.plans.storage import output_path, replace_table

# Text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 8 << 20


def text_bytes_of(text_col: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def ids_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text's bytes, as ``id`` and ``text``, whatever other columns exist."""
    return docs.select(F.col(id_col).cast("long").alias("id"), text_bytes_of(text_col).alias("text"))


def held_out_rows(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose id falls into the held-out fold of a CRC-32 split of the ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and the n + 1 offsets that separate its rows."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, which cuts its lineage."""
    return replace_table(df, output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}"))


def keep_texts(
    docs: DataFrame, wanted: Callable[[], Callable[[pa.Array], np.ndarray]], text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose own text is wanted.

    ``wanted`` is called once per task and returns a function from texts to flags. No ids
    are compared, so rows with equal or null ids are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = wanted()
        for part in text_slices(batches, "__text_bytes"):
            kept = pa.array(flags(part.column("__text_bytes")), pa.bool_())
            yield part.select(range(part.num_columns - 1)).filter(kept)

    return docs.withColumn("__text_bytes", text_bytes_of(text_col)).mapInArrow(run, docs.schema)


def read_bytes(path: str) -> bytes:
    """The content of a small local file, such as a tokenizer's vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
