"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from corpus import documents, odd_texts, prose

from storefront.llm.simhash import drop_near_duplicates, near_duplicates, near_links


def plain_fingerprint(text, k):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, limit):
    """Smallest reachable key for each key of ``values`` (key -> fingerprint)."""
    group = {key: key for key in values}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (values[a] ^ values[b]).bit_count() <= limit:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: root(key) for key in keys}


def edited(rng, text):
    words = text.split()
    words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    base = [prose(rng, 150) for _ in range(12)]
    texts = odd_texts() + base + [edited(rng, t) for t in base for _ in range(6)] + base[:3]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts), 4, 4).collect()}
    values = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts, 1)}
    groups = plain_groups(values, 4)
    assert got == {i: (f"{v:016x}", groups[i]) for i, v in values.items()}


@pytest.mark.parametrize("limit", [0, 1, 2, 4, 6])
def test_links_connect_what_is_close(spark, limit):
    """Chains and dense clusters of fingerprints, more in a group than the small-group path takes."""
    rng = random.Random(limit)
    values = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(values)[:4]:
        for _ in range(90):
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    nodes = dict(enumerate(sorted(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in nodes.items()]
    links = near_links(spark.createDataFrame(signed, "id long, fingerprint long"), limit).collect()
    assert all((nodes[r.a] ^ nodes[r.b]).bit_count() <= limit for r in links)
    group = {i: i for i in nodes}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for r in links:
        low, high = sorted((root(r.a), root(r.b)))
        group[high] = low
    assert {i: root(i) for i in nodes} == plain_groups(nodes, limit)


def test_dropping_keeps_one_row_of_each_group(spark):
    rng = random.Random(3)
    text = prose(rng, 300)
    df = documents(spark, [text, text, text + " end", prose(rng, 300)])
    kept = drop_near_duplicates(df, 4, 4)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert near_duplicates(documents(spark, []), 4, 4).count() == 0


def test_rows_with_equal_or_no_ids_are_told_apart(spark):
    rng = random.Random(21)
    texts = [prose(rng, 80) for _ in range(4)]
    rows = [(5, texts[0]), (5, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [5, 3, None, None]))
