"""Encoding against the tiktoken library with the same ranks, and the round trip."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from corpus import documents, odd_texts, prose

from storefront.llm.byte_bpe import SPLIT_PATTERN, decode_ids, default_rank_file, encode_texts, read_ranks


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    rng = random.Random(5)
    letters = "abcdefgh ijklm'sté ñ漢字\n  .,!?0123456789 　👩🏽"
    texts = odd_texts() + [prose(rng, 40) for _ in range(20)]
    texts += ["".join(rng.choices(letters, k=200)) for _ in range(100)]
    ranks = {token: rank for rank, token in enumerate(read_ranks(default_rank_file()))}
    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in decode_ids(encode_texts(documents(spark, texts))).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded) == (text or "").encode()


def test_every_token_encodes_to_itself(spark):
    tokens = [t.decode() for t in read_ranks(default_rank_file()) if t.isascii()][::25]
    ids = {r.doc_id: bytes(r.token_ids) for r in encode_texts(documents(spark, tokens), pattern=r"(?s).+").collect()}
    ranks = {token: rank for rank, token in enumerate(read_ranks(default_rank_file()))}
    assert ids == {i: ranks[t.encode()].to_bytes(4, "little") for i, t in enumerate(tokens, 1)}


def test_empty_table(spark):
    assert decode_ids(encode_texts(documents(spark, []))).count() == 0
