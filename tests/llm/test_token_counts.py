"""Token counts against the tokenizers library, and what the cache saves."""

from __future__ import annotations

import random

from corpus import documents, odd_texts, prose
from tokenizers import Tokenizer

from storefront.llm.token_counts import count_tokens, default_tokenizer_file


def test_counts_equal_the_library_and_misses_are_encoded_once(spark, scratch_dir):
    rng = random.Random(6)
    letters = "abc DEF'sté ñ漢字İΣς\n  .,!?012 　́👩🏽<|endoftext|>"
    texts = odd_texts() + ["".join(rng.choices(letters, k=120)) for _ in range(100)] + [prose(rng, 50)] * 30
    plain = Tokenizer.from_file(default_tokenizer_file())
    cache = f"{scratch_dir}/cache"
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts), cache).collect()}
        assert got == {
            i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts, 1)
        }
        # The second call finds every text in the cache and adds none.
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    more = count_tokens(documents(spark, [*texts[:5], "a new text"]), cache)
    assert more.count() == 6
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1


def test_another_tokenizer_has_counts_of_its_own(spark, scratch_dir):
    text = open(default_tokenizer_file(), encoding="utf-8").read()
    with open(f"{scratch_dir}/copy.json", "w", encoding="utf-8") as file:
        file.write(text + "\n")
    cache = f"{scratch_dir}/cache"
    count_tokens(documents(spark, ["one text"]), cache)
    count_tokens(documents(spark, ["one text"]), cache, f"{scratch_dir}/copy.json")
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2


def test_empty_table(spark, scratch_dir):
    assert count_tokens(documents(spark, []), f"{scratch_dir}/cache").count() == 0
