"""Benchmark matches against a search of every window in every document."""

from __future__ import annotations

import random
import re

from corpus import documents, odd_texts, prose

from storefront.llm import contamination
from storefront.llm.contamination import benchmark_matches, drop_contaminated


def words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(texts, items, window=10):
    out = {}
    for doc_id, text in enumerate(texts, 1):
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            ask = words(item)
            for i in range(max(1, len(ask) - window + 1) if ask else 0):
                part = ask[i : i + window]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item_id)
        out[doc_id] = (len(own), hit, sorted(x for x in found if x is not None))
    return out


def sample():
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randint(12, 40))) for i in range(8)]
    items += [(20, "Only, Four: Short-words"), (21, "a"), (22, ""), (23, None), (24, "..."), (None, prose(rng, 15))]
    items += [(25, items[0][1]), (26, "ÀÉ ß"), (26, "漢字 x")]
    texts = odd_texts() + [prose(rng, 50) for _ in range(10)]
    for _, item in items[:8]:
        cut = item.split()
        texts.append(f"{prose(rng, 5)} {item.upper()}! {prose(rng, 5)} {item}")
        texts.append(" ".join(cut[:9]))
        texts.append(f"{' - '.join(cut[1:12])} {prose(rng, 30)}")
    texts += [items[13][1], "only four short words", "only four short", "xonly four short words", " ".join(items[1][1].split()[-10:])]
    return texts, items


def check(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {
        r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.first_word, s.last_word + 1)}, r["items"])
        for r in benchmark_matches(documents(spark, texts), benchmark).collect()
    }
    assert got == expected(texts, items)


def test_matches_every_window(spark):
    check(spark, *sample())


def longest_match(item, own, window):
    """(words, -place in the document) of the longest run that both word lists share, if long enough."""
    best = None
    for i in range(len(item)):
        for at in range(len(own)):
            n = 0
            while i + n < len(item) and at + n < len(own) and item[i + n] == own[at + n]:
                n += 1
            if n >= min(window, len(item)) and (best is None or (n, -at) > best):
                best = (n, -at)
    return best


def test_longest_match_of_each_item(spark):
    texts, items = sample()
    texts = [t for t in texts if t is None or len(t) < 2000]
    texts.append("a b c d " + " ".join(items[2][1].split()[1:]) + " " + items[2][1])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in benchmark_matches(documents(spark, texts), benchmark).collect():
        own, want = words(texts[row.doc_id - 1]), {}
        for item_id, item in items:
            match = longest_match(words(item), own, 10)
            if match and item_id is not None and match > want.get(item_id, (0, 0)):
                want[item_id] = match
        assert {m.item_id: (m.n_words, -m.first_word) for m in row.longest} == want
        for m in row.longest:
            part = own[m.first_word : m.first_word + m.n_words]
            assert any(words(item)[m.item_word : m.item_word + m.n_words] == part for i, item in items if i == m.item_id)


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 400)
    check(spark, *sample())


def test_empty_tables_and_dropping(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.spans for r in benchmark_matches(documents(spark, ["a b", None]), nothing).collect()] == [[], []]
    texts, items = sample()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_matches(documents(spark, []), benchmark).count() == 0
    df = documents(spark, texts)
    kept = drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected(texts, items).items() if not v[1]}


def test_rows_with_equal_or_no_ids_are_judged_one_by_one(spark):
    leak = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    rows = [(1, "clean"), (1, f"x {leak}"), (None, "clean too"), (None, leak)]
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(r.text for r in kept) == ["clean", "clean too"]
