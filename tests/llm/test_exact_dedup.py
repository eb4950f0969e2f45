"""Exact duplicates against grouping in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from corpus import documents, odd_texts, prose

from storefront.llm import exact_dedup
from storefront.llm.exact_dedup import RadixTrie, drop_exact_duplicates, exact_duplicates


def expected(texts, pick=max):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts, 1):
        groups[text or ""].append(doc_id)
    return {
        i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def sample_texts():
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 30)) for _ in range(60)]
    near = [t + " " for t in texts[:10]] + [t[:-1] for t in texts[:10]]
    return odd_texts() * 2 + texts + near + texts[:20] + [texts[0]] * 150


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_matches_a_dictionary(spark, keep, pick):
    texts = sample_texts()
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(documents(spark, texts), keep=keep).collect()}
    assert got == expected(texts, pick)


def test_a_trie_that_hands_out_subtrees_gives_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 2000)
    texts = sample_texts()
    trie, parts = RadixTrie(), []
    for i, text in enumerate(texts):
        trie.insert((text or "").encode(), i, i, 1)
        if trie.held > 2000:
            parts += list(trie.shrink(1000))
            assert trie.held <= 1000 or not trie.root.children
    parts += list(trie.rows())
    totals = defaultdict(int)
    for text, _, _, n in parts:
        totals[text] += n
    wanted = defaultdict(int)
    for text in texts:
        wanted[(text or "").encode()] += 1
    assert totals == wanted


def test_dropping_keeps_whole_rows_and_null_ids(spark):
    df = documents(spark, ["a", "a", "b", None, ""])
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    nulls = spark.createDataFrame([(None, "a"), (None, "a"), (7, "b"), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_duplicates(nulls).collect())
    assert got == [(0, 0, True), (0, 0, True), (0, 7, False), (7, 7, True)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_one_row_stays_for_each_text(spark):
    """A batch loaded twice repeats ids and texts; other rows have no id at all."""
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (0, "c"), (None, "c"), (3, None), (3, "")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [("", 3), ("a", 2), ("b", None), ("c", 0)]
