"""Aligned tokens against both tokenizer libraries run on whole texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from corpus import documents, odd_texts, prose
from tokenizers import Tokenizer

from storefront.llm.token_alignment import align_tokens, common_ends, default_tokenizer_files


def plain_tokens(texts):
    """(ids, token bytes) of both tokenizers for each text, or nothing where they do not spell it."""
    first_file, second_file = default_tokenizer_files()
    first, second = Tokenizer.from_file(first_file), sentencepiece.SentencePieceProcessor(model_file=second_file)
    first.encode_special_tokens = True
    result = []
    for text in texts:
        if not text:
            result.append(None)
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        ends_a = [len((" " + text)[:end].encode()) for _, end in a.offsets]
        spelt = b"".join(
            bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, second.id_to_piece(i)) for i in b)
        )
        result.append((a.ids, ends_a, b) if spelt == (" " + text).encode() else None)
    return second, result


def test_matches_the_libraries_on_whole_texts(spark):
    """Texts in ASCII, where the library's character offsets are byte offsets, against ends taken as sets."""
    rng = random.Random(1)
    texts = [t for t in odd_texts() if t is None or t.isascii()]
    texts += [prose(rng, 60) + rng.choice([".", "\n\n  x", "  <s> </s>", " don't 12345"]) for _ in range(20)] + ["a ▁b"]
    second, tokens = plain_tokens(texts)
    groups, links = {}, Counter()
    for i, own in enumerate(tokens, 1):
        if own is None:
            continue
        a, ends_a, b = own
        sizes = [1 if second.is_byte(t) else len(second.id_to_piece(t).encode().replace("▁".encode(), b" ")) for t in b]
        ends_b = list(accumulate(sizes))
        shared = sorted(set(ends_a) & set(ends_b))
        where_a, where_b = ({end: k for k, end in enumerate(ends)} for ends in (ends_a, ends_b))
        groups[i] = a, b, [(where_a[end], where_b[end]) for end in shared]
        links.update((a[x], b[y]) for x, y in groups[i][2])
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)

    got = {r.doc_id: r for r in align_tokens(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i in range(1, len(texts) + 1):
        row = got[i]
        if i not in groups:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, ""), texts[i - 1]
            continue
        a, b, cuts = groups[i]
        own = [(a[x], b[y]) for x, y in cuts]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(cuts), len(cuts))
        assert row.n_best == sum(links[link] == highest[link[1]] for link in own)
        assert row.count_sum == sum(links[link] for link in own)
        text, x, y = [], 0, 0
        for i_a, i_b in cuts:
            text.append(",".join(map(str, a[x : i_a + 1])) + "|" + ",".join(map(str, b[y : i_b + 1])))
            x, y = i_a + 1, i_b + 1
        assert row.groups == ";".join(text)


def test_other_scripts_keep_their_bytes(spark):
    """Texts beyond ASCII: the ids are the libraries' own, and every group spells the same bytes on both sides."""
    texts = [t for t in odd_texts() if t and not t.isascii()] + ["Ünïcode   x y 漢字かな交じり文 　z", "한국어 텍스트"]
    _, tokens = plain_tokens(texts)
    got = {r.doc_id: r for r in align_tokens(documents(spark, texts)).collect()}
    for i, own in enumerate(tokens, 1):
        sides = [group.split("|") for group in got[i].groups.split(";")]
        assert [int(t) for a, _ in sides for t in a.split(",")] == own[0]
        assert [int(t) for _, b in sides for t in b.split(",")] == own[2]
    assert len(got) == len(texts)


def test_common_ends():
    rng = random.Random(9)
    for _ in range(300):
        size = rng.randint(1, 80)
        share = rng.choice([0.2, 0.7, 0.97])
        a, b = (sorted({size, *(k for k in range(1, size) if rng.random() < share)}) for _ in range(2))
        at_a, at_b = common_ends(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))
    assert common_ends([], []) == ([], [])


def test_empty_table(spark):
    assert align_tokens(documents(spark, [])).count() == 0
