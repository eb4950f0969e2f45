"""Removed bytes against a count of every string of the length in every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_texts, prose

from storefront.llm.repeated_passages import deep_shallow_sort, remove_repeated_passages


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = {}
    for doc_id, text in enumerate(data, 1):
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = b"\x01" * length
        spans = sum(c and not covered[i - 1] if i else c for i, c in enumerate(covered))
        out[doc_id] = (len(text), spans, bytes(b for b, c in zip(text, covered) if not c))
    return out


def sample(rng, length):
    passages = [prose(rng, 200)[:size] for size in (length - 1, length, length + 1, 2 * length, 3 * length + 7)]
    texts = [t for t in odd_texts() if len(t or "") < 10_000]
    for _ in range(60):
        parts = [prose(rng, rng.randint(0, 60)), rng.choice(passages), prose(rng, rng.randint(0, 5)), rng.choice(passages)]
        texts.append("é".join(parts[: rng.randint(1, 4)]))
    line = prose(rng, 6)
    return texts + texts[-3:] + [f"{line}\n" * 40, f"x{line}\n" * 3, "ab" * length, "\x00" * (length + 5), "ab" * length + "c"]


@pytest.mark.parametrize("length", [64, 100, 400])
def test_removes_what_a_full_count_removes(spark, length):
    texts = sample(random.Random(length), length)
    got = {
        r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept))
        for r in remove_repeated_passages(documents(spark, texts), length).collect()
    }
    assert got == expected(texts, length)


def test_sorting_orders_rows_and_gives_common_prefixes():
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 2, (300, 90), dtype=np.uint8)
    rows[50:200, :60] = rows[0, :60]
    rows[220:240] = rows[3]
    order, common = deep_shallow_sort(rows)
    ordered = [rows[i].tobytes() for i in order]
    assert ordered == sorted(row.tobytes() for row in rows)
    for i in range(1, len(rows)):
        differs = np.flatnonzero(rows[order[i]] != rows[order[i - 1]])
        assert common[i] == (differs[0] if len(differs) else rows.shape[1])


def test_empty_table_and_a_single_text(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    row = remove_repeated_passages(documents(spark, ["only one"])).first()
    assert (row.n_bytes, row.spans, bytes(row.kept)) == (8, [], b"only one")
