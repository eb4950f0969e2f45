"""Small corpora made up for the tests, with the odd rows that every operator must accept."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n_tokens string, digest string"

SYLLABLES = "ka lo mi ne tu sha ver dol pi run esk ta ul".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, non-ASCII, control characters, special-token strings and one very long text."""
    return [
        None, "", " ", "\t\n \x0b", "a", "A", "ÀÉ ß ſ 漢字 👩‍👩‍👧", "x\x00y\x1fz", "  two  blanks ", "it's 'll 123abc",
        "<|endoftext|> <|startoftext|>x", "é ́a", "zz" * 3000, "word " * 40_000, "a" * 399, "line\r\nline end",
    ]


def rows(texts: list[str | None], first_id: int = 1) -> list[tuple]:
    """Rows of a documents table with columns whose names operators also use inside."""
    return [(first_id + i, text, None, None, None, "x", None, "y") for i, text in enumerate(texts)]


def documents(spark, texts: list[str | None], parts: int = 3):
    if not texts:
        return spark.createDataFrame([], SCHEMA)
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(parts)
