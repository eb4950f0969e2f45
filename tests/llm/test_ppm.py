"""Language-model scores against a plain byte-by-byte model, and on held-out text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import log10

import pytest
from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F

from storefront.llm import ppm
from storefront.llm.ppm import END, ORDER, score_documents


def plain_tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)] + [END]


def plain_bytes(text):
    """The bytes predicted, with the line ends before them."""
    return END * ORDER + b" ".join(plain_tokens(text)[:-1]) + END


def plain_model(texts):
    after = defaultdict(Counter)
    for whole in map(plain_bytes, texts):
        for i in range(ORDER, len(whole)):
            for start in range(i - ORDER, i + 1):
                after[whole[start:i]][whole[i]] += 1
    return after


def plain_log10(after, text):
    """Code length of one text by escapes and exclusion, one byte at a time."""
    whole, total = plain_bytes(text), 0.0
    for i in range(ORDER, len(whole)):
        ruled_out = set()
        for start in range(i - ORDER, i + 1):
            seen = {b: n for b, n in after[whole[start:i]].items() if b not in ruled_out}
            if not seen:
                continue
            if whole[i] in seen:
                total += log10((seen[whole[i]] - 0.5) / sum(seen.values()))
                break
            total += log10(0.5 * len(seen) / sum(seen.values()))
            ruled_out |= seen.keys()
        else:
            total -= log10(256 - len(ruled_out))
    return total


@pytest.mark.parametrize("size", [8_000_000, 3_000])
def test_scores_equal_the_plain_model(spark, monkeypatch, size):
    """The trie is dealt out over several tasks, and its values over several scans when blocks are small."""
    monkeypatch.setattr(ppm, "BLOCK_GRAMS", size)
    rng = random.Random(8)
    texts = [t for t in odd_texts() if len(t or "") < 10_000] + [prose(rng, 80) for _ in range(25)] + ["ß kalox", "q" * 500]
    after = plain_model(t for i, t in enumerate(texts, 1) if i % 3)
    got = {r.doc_id: r.score for r in score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    assert [got[i] for i in range(1, len(texts) + 1)] == pytest.approx([plain_log10(after, t) for t in texts])


def test_contexts_cross_words(spark):
    """Words in the order that was learnt score above the same words in another order."""
    learnt = ["one two three four five six"] * 3 + ["six five four three two one"]
    texts = [*learnt, "one two three four five six", "four one six three five two"]
    got = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id") <= 4).collect()}
    assert got[5].score > got[6].score + 3 and got[5].base_score == pytest.approx(got[6].base_score)


@pytest.mark.parametrize("shared", [400_000, 5])
def test_counts_and_base_score(spark, monkeypatch, shared):
    """With few shared tokens nearly all values come from the join; the result is the same."""
    monkeypatch.setattr(ppm, "SHARED_TOKENS", shared)
    rng = random.Random(9)
    texts = odd_texts() + [prose(rng, 60) for _ in range(40)] * 2
    got = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(t for i, text in enumerate(texts, 1) if i % 3 for t in plain_tokens(text))
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        tokens, row = plain_tokens(text), got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        base = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_known_language_scores_above_noise(spark):
    rng = random.Random(10)
    texts = [prose(rng, 200) for _ in range(60)]
    noise = [" ".join("".join(rng.choices("qwzxjv", k=6)) for _ in range(200)) for _ in range(3)]
    rows = score_documents(documents(spark, texts + noise), F.col("doc_id") <= 50).collect()
    per_token = {r.doc_id: r.score / r.n_tokens for r in rows}
    assert min(per_token[i] for i in range(51, 61)) > max(per_token[i] for i in range(61, 64)) + 1


def test_nothing_to_learn_from(spark):
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0
    rows = score_documents(documents(spark, ["ab", None]), F.lit(False)).collect()
    assert sorted(round(r.score / log10(256)) for r in rows) == [-3, -1]
