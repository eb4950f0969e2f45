"""The operators as registered for a data folder: every returned column against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
from corpus import documents, odd_texts, prose
from tokenizers import Tokenizer

from storefront.llm import queries
from storefront.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from test_contamination import expected
from test_ppm import plain_tokens
from test_simhash import plain_fingerprint, plain_groups


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd, repeated and near-equal texts, benchmark passages, and labels for some."""
    rng = random.Random(12)
    items = [(i, prose(rng, 14)) for i in range(12)]
    shared = prose(rng, 90)
    texts = [t for t in odd_texts() if len(t or "") < 8_000] + [prose(rng, 40) for _ in range(20)]
    texts += texts[-3:] + [f"{prose(rng, 8)} {shared} {prose(rng, 8)}" for _ in range(3)]
    texts += [f"{prose(rng, 5)} {item} {prose(rng, 5)}" for _, item in items[:4]]
    root = tmp_path_factory.mktemp("corpus")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(1, len(texts) + 1)]
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root), dict(enumerate(texts, 1)), items


def run(spark, folder, query, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in query(spark, folder[0]).collect()}


def test_exact_duplicates(spark, folder):
    texts = {i: t or "" for i, t in folder[1].items()}
    keep, size = {}, Counter(texts.values())
    for i, text in texts.items():
        keep[text] = max(i, keep.get(text, 0))
    got = run(spark, folder, queries.exact_duplicates, "keep_id", "group_size", "kept", "text_sha256")
    assert got == {i: (keep[t], size[t], keep[t] == i, sha(t)) for i, t in texts.items()}


def test_near_duplicates(spark, folder):
    values = {i: plain_fingerprint(t, 4) for i, t in folder[1].items()}
    groups = plain_groups(values, 4)
    got = run(spark, folder, queries.near_duplicates, "fingerprint", "component_id")
    assert got == {i: (f"{v:016x}", groups[i]) for i, v in values.items()}


def test_byte_bpe_round_trip(spark, folder):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    want = {}
    for i, text in folder[1].items():
        ids = library.encode_ordinary(text or "")
        want[i] = len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text or "")
    assert run(spark, folder, queries.byte_bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_document_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in folder[1].items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[i] = len((text or "").encode()), n, n > 2048
    assert run(spark, folder, queries.document_token_counts, "n_bytes", "n_tokens", "over_limit") == want


def test_contaminated_documents(spark, folder):
    _, texts, items = folder
    want = {}
    for i, (n_words, hit, found) in expected(list(texts.values()), items).items():
        want[i] = n_words, len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)
    got = run(spark, folder, queries.contaminated_documents, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and sum(row[-1] for row in want.values()) == 4


def test_repeated_passages_removed(spark, folder):
    texts, seen = {i: (t or "").encode() for i, t in folder[1].items()}, Counter()
    for text in texts.values():
        seen.update(text[k : k + 400] for k in range(len(text) - 399))
    want = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\x01" * 400
        kept = bytes(b for b, out in zip(text, gone) if not out)
        want[i] = len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), sha(kept)
    assert run(spark, folder, queries.repeated_passages_removed, "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_held_out_folds_and_score_ranges(spark, folder):
    texts = folder[1]
    learnt = Counter(t for i, text in texts.items() if fold(i, 7) != 2 for t in plain_tokens(text))
    want = {}
    for i, text in texts.items():
        tokens = plain_tokens(text)
        want[i] = fold(i, 7) == 2, len(tokens), sum(t in learnt for t in tokens), sum(learnt.values())
    assert run(spark, folder, queries.language_model_scores, "held_out", "n_tokens", "n_known", "train_tokens") == want
    toxic = run(spark, folder, queries.toxicity_scores, "held_out", "score", "predicted")
    assert {i: row[0] for i, row in toxic.items()} == {i: fold(i, 4) == 2 for i in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in toxic.values())
    langs = run(spark, folder, queries.document_languages, "held_out", "lang_pred", "score")
    assert langs == {i: (fold(i, 3) == 1, "und", 0.0) for i in texts}  # the table names no language
    assert len(run(spark, folder, queries.quality_grades, "expected_grade")) == len(texts)
