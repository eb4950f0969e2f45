"""Each pipeline stage acts on what the one before kept, and returns the documents' columns."""

from __future__ import annotations

import os
import sys

from testdata import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_shrink_the_corpus(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == len(sizes)
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "token_ids"]
    assert {r.doc_id for r in encoded.collect()} == {r.doc_id for r in docs.collect()}


def test_null_texts_and_missing_tables_rows(spark, scratch_dir):
    """Without ratings and benchmark items only copies go; without documents nothing is left."""
    texts = [None, "", "one two three", "one two three", None, "another text of a few words"]
    tables = {
        "documents": spark.createDataFrame([(i, t, None, "a", 0) for i, t in enumerate(texts)],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
        (df.limit(0) if name == "documents" else df).write.parquet(f"{scratch_dir}/empty/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert len(kept) == 3 and {3, 5} < kept
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
