"""Quality grades, toxicity and languages on held-out documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F

from storefront.llm.languages import document_languages, learn_languages
from storefront.llm.quality import drop_low_quality, fit_ordinal, fit_quality_model, grade_documents
from storefront.llm.toxicity import WordEvidence, fit_toxicity_model, score_toxicity


def test_ordinal_fit_recovers_ordered_grades():
    rng = np.random.default_rng(11)
    features = rng.normal(size=(4000, 5)).astype(np.float32)
    quality = features @ np.array([2.0, -1.0, 0.5, 0.0, 0.0]) + rng.logistic(size=4000)
    grades = np.searchsorted([-2.0, 0.0, 1.5], quality) * 10
    model = fit_ordinal(features, grades)
    assert model.grades == [0, 10, 20, 30]
    assert model.weights == pytest.approx([2.0, -1.0, 0.5, 0.0, 0.0], abs=0.15)
    assert model.thresholds == pytest.approx([-2.0, 0.0, 1.5], abs=0.15)
    above = model.above(features)
    assert (np.diff(above, axis=1) <= 0).all()


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(12)
    texts, grades = [], []
    for i in range(240):
        text = prose(rng, rng.randint(20, 120))
        grade = i % 3
        texts.append({0: text.replace(" ", "### "), 1: text.replace(" ", " | "), 2: text}[grade])
        grades.append(grade)
    df = documents(spark, texts + odd_texts())
    ratings = spark.createDataFrame(
        [(i, g if i % 5 else None) for i, g in enumerate(grades, 1)] + [(None, 1)], "doc_id long, rating int"
    )
    model = fit_quality_model(df, ratings, F.col("rating"))
    rows = {r.doc_id: r for r in grade_documents(df, model, at_least=1).collect()}
    assert len(rows) == len(texts) + len(odd_texts())
    for i in range(5, 241, 5):
        assert round(rows[i].expected_grade) == grades[i - 1]
        assert (rows[i].p_at_least > 0.5) == (grades[i - 1] >= 1)
    assert rows[241].p_at_least == 0 and rows[241].expected_grade == 0
    kept = drop_low_quality(df.filter("doc_id <= 240"), model, at_least=2)
    assert kept.columns == df.columns
    assert abs(kept.count() - 80) <= 2


def test_toxicity_finds_new_forms_of_known_expressions(spark):
    """The insults are invented words."""
    rng = random.Random(13)
    texts, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randint(30, 200)).split()
        toxic = int(i % 5 == 0)
        for _ in range(len(words) // 15 if toxic else 0):
            words.insert(rng.randrange(len(words)), "grobnik" + rng.choice(["", "el", "usta", "ov", "erlo"]))
        texts.append(" ".join(words))
        labels.append((i + 1, toxic))
    df = documents(spark, texts + odd_texts())
    table = spark.createDataFrame([*labels, (None, 1), (700, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(df, table, F.col("doc_id") % 4 != 0)
    rows = {r.doc_id: r.score for r in score_toxicity(df, model).collect()}
    assert len(rows) == len(texts) + len(odd_texts()) and all(0 <= s <= 1 for s in rows.values())
    held_out = [(rows[i], toxic) for i, toxic in labels if i % 4 == 0]
    assert all((score >= 0.3) == bool(toxic) for score, toxic in held_out)
    assert rows[601] < 0.3


def test_toxicity_reads_words_to_their_end():
    """Passages without blanks are one word; characters and the insult are picked at random for the test."""
    rng = random.Random(15)
    signs = [chr(c) for c in range(0x4E00, 0x4E40)]
    insult = "".join(chr(c) for c in range(0x5F00, 0x5F0A))
    plain = ["".join(rng.choices(signs, k=30)) for _ in range(60)]
    words = [*plain, *(p[:12] + insult + p[12:] for p in plain[:20])]
    evidence = WordEvidence.learn([w.encode() for w in words], [0] * 60 + [1] * 20, [1] * 60 + [0] * 20)
    new = "".join(rng.choices(signs, k=30))
    assert evidence.of((new[:15] + insult + new[15:]).encode()) > evidence.of(new.encode()) + 2


def test_short_toxic_words_are_known_inside_long_ones():
    """The insult is an invented word that only stands alone in what the model learns from."""
    rng = random.Random(17)
    plain = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(4, 9))) for _ in range(400)]
    evidence = WordEvidence.learn([w.encode() for w in [*plain, "grobnik"]], [2] * 400 + [50], [2] * 400 + [0])
    start, end = "".join(plain[:3])[:16], plain[3]
    assert evidence.of(f"{start}grobnik{end}".encode()) > evidence.of(f"{start}{plain[4]}{end}".encode()) + 2


def test_quality_is_judged_by_row(spark):
    """Rows that share an id, or have none, do not vouch for each other."""
    rng = random.Random(16)
    texts = [prose(rng, 60) if i % 2 else prose(rng, 60).replace(" ", "### ") for i in range(80)]
    df = documents(spark, texts)
    ratings = spark.createDataFrame([(i + 1, i % 2) for i in range(80)], "doc_id long, rating int")
    model = fit_quality_model(df, ratings, F.col("rating"))
    same = df.withColumn("doc_id", F.when(F.col("doc_id") > 40, 7))
    kept = drop_low_quality(same, model, at_least=1)
    assert kept.schema == same.schema
    assert sorted(r.text for r in kept.collect()) == sorted(texts[1::2])


def test_languages_and_mixtures(spark):
    rng = random.Random(14)
    tongues = {"aa": "ka lo mi ne tu".split(), "bb": "schü wer gen ßen ich".split(), "cc": "漢 字 語 文 中".split()}

    def speak(lang, n):
        return " ".join("".join(rng.choices(tongues[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, speak(lang, 40), lang) for i, lang in enumerate([*tongues] * 20)]
    model = learn_languages(spark.createDataFrame([*rows, (99, "x", None), (98, None, "aa")], "doc_id long, text string, lang string"))
    assert model.names == ["aa", "bb", "cc"]
    texts = [speak("aa", 30), speak("bb", 3), f"{speak('cc', 60)} {speak('bb', 30)}", "123 ...", None, "", " \n"]
    got = {r.doc_id: r for r in document_languages(documents(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "cc", "und", "und", "und", "und"]
    assert [len(got[i].languages) for i in range(1, 8)] == [1, 1, 2, 0, 0, 0, 0]
    assert got[3].score == pytest.approx(2 / 3, abs=0.05)
    odd = document_languages(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)


def test_empty_tables_and_models_without_examples(spark):
    none = documents(spark, [])
    some = documents(spark, ["a text", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert grade_documents(some, fit_quality_model(none, labels, F.col("quality")), at_least=1).count() == 2
    toxicity = fit_toxicity_model(none, labels, F.lit(True))
    assert max(r.score for r in score_toxicity(some, toxicity).collect()) < 0.01
    assert {r.lang_pred for r in document_languages(some, learn_languages(none)).collect()} == {"und"}
