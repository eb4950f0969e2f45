"""The operators applied to whole tables of one data folder, with production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import (
    byte_bpe,
    contamination,
    exact_dedup,
    languages,
    lattice_links,
    ppm,
    quality,
    repeated_passages,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    whitening,
)
from storefront.llm.arrow_text import held_out_rows
from storefront.plans.storage import output_path

# From this chance on, a document is taken as toxic.
TOXIC_FROM = 0.3
# Documents with more tokens than this do not fit the model's context.
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the text's digest."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text decoded from them."""
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, folder, "documents")))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies, at most four differing bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more words of benchmark items, and of which."""
    found = contamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is over the context's length.

    The cache starts empty, so each distinct text of the table is encoded once. A
    scheduled job passes a lasting folder to ``count_tokens`` instead.
    """
    cache = output_path(spark, "llm", f"token-counts-{uuid.uuid4().hex}")
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a byte model and under plain token frequencies.

    One id in seven is held out: these documents are scored but not learnt from.
    """
    docs, held_out = _table(spark, folder, "documents"), held_out_rows("doc_id", 7, 2)
    scores = ppm.score_documents(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that every document is toxic; labels of one id in four are held out."""
    docs, held_out = _table(spark, folder, "documents"), held_out_rows("doc_id", 4, 2)
    model = toxicity.fit_toxicity_model(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.OrdinalModel:
    """Grades from the labels: 0 poor text, 1 sound text that is toxic, 2 sound text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    return quality.fit_quality_model(docs, labels, grade)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade (0 to 2) and the chance that its text is sound."""
    docs = _table(spark, folder, "documents")
    return quality.grade_documents(docs, quality_model(docs, _table(spark, folder, "labels")), at_least=1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language and the others it mixes in; one id in three is not learnt from."""
    docs, held_out = _table(spark, folder, "documents"), held_out_rows("doc_id", 3, 1)
    found = languages.document_languages(docs, languages.learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), length=400)
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to others of its label at a cosine of 0.98 or more, and its component."""
    return lattice_links.embedding_duplicates(_table(spark, folder, "embeddings"), least_cosine=0.98)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components, each of variance 1.

    A deviation beyond the range of a long is null.
    """
    rows = whitening.whiten(_table(spark, folder, "embeddings"), components=4)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and a digest of their groups."""
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
