"""Byte-level BPE encoding and decoding from a rank file, run by a SentencePiece model.

A rank file lists byte strings with their merge ranks. The model is written
directly from it, without training: every byte becomes one printable character,
a token becomes the piece spelt with these characters, and its score is the
negative rank, so SentencePiece merges in the order of the ranks. No text
normalisation is left to the model. A text is first split by the tokenizer's
pattern and each part is encoded separately; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import read_bytes, text_bytes_of, text_slices

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character 0x4E00 + b: neither white space nor a mark with a meaning of its own.
_FIRST_CHAR = 0x4E00
# A task remembers the ids of up to this many different parts, each of at most this many characters.
_MEMORY_PARTS, _MEMORY_CHARS = 500_000, 64


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank. Ranks must run from 0 without gaps."""
    rows = [line.split() for line in read_bytes(path).splitlines() if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in rows}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks have gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _spelt(token: bytes) -> str:
    return "".join(chr(_FIRST_CHAR + b) for b in token)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def model_from_ranks(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks; one unknown piece follows them."""

    def piece(text: str, score: float, kind: int) -> bytes:
        # SentencePiece message: 1 piece, 2 score, 3 type (1 normal, 2 unknown).
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = b"".join(piece(_spelt(token), -float(rank), 1) for rank, token in enumerate(tokens))
    # TrainerSpec: 3 model type (2 = BPE), 4 vocabulary size, 40 to 43 ids of unknown, begin, end and padding.
    absent = (1 << 64) - 1
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    trainer += b"".join(_number(n, absent) for n in (41, 42, 43))
    # NormalizerSpec: 1 name, 3 add a leading blank, 4 remove extra blanks, 5 escape blanks.
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return pieces + piece("<unk>", 0.0, 2) + _message(2, trainer) + _message(3, normalizer)


class _Codec:
    """Encodes texts to packed ids and back; made once in each task."""

    def __init__(self, tokens: list[bytes], pattern: str):
        self.tokens = tokens
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_from_ranks(tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def part_ids(self, part: str) -> bytes:
        # A part that is itself a token is that token, even where merges alone would not reach it.
        raw = part.encode()
        ids = self.whole.get(raw)
        if ids is None:
            ids = np.array(self.model.encode(_spelt(raw)), dtype="<u4").tobytes()
        if len(part) <= _MEMORY_CHARS:
            if len(self.known) >= _MEMORY_PARTS:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, part_ids = self.known.get, self.part_ids
        return b"".join([known(part) or part_ids(part) for part in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts; special tokens are neither added nor recognised.

    Returns one row per input row: the id under its own name and ``token_ids``, the
    ids packed as little-endian unsigned 32-bit integers, the usual form of token
    files. Null and empty texts give no ids. Further columns are ignored.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(tokens.value, pattern)
        for part in text_slices(batches):
            ids = [codec.encode(text.decode("utf-8", "replace")) for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("id"), pa.array(ids, pa.binary())], names=["id", "token_ids"])

    texts = docs.select(F.col(id_col).alias("id"), text_bytes_of(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that packed ids stand for, to the rows of ``encode_texts``.

    Bytes, not text: single tokens may hold part of a character. Null ids give no bytes.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.value
        for part in text_slices(batches, ids_col):
            texts = [
                b"".join(map(table.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                for ids in part.column(ids_col).to_pylist()
            ]
            yield pa.record_batch(
                [*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"]
            )

    return encoded.mapInArrow(run, schema)
