"""Byte-level BPE encoding and decoding from a rank file.

The rank file's vocabulary is written directly as a sentencepiece BPE model:
every byte becomes one character, a piece's score is its negative rank and texts
are not normalised. sentencepiece then merges the same pairs in the same order
as the rank file asks for. Texts are split into pre-tokens first and each one is
encoded separately. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a task remembers at a time.
REMEMBERED = 400_000
_BYTE_CHARS = {b: chr(0x100 + b) for b in range(256)}
_UNKNOWN, _BPE = 2, 2  # sentencepiece's numbers for the type of the unknown piece and of the model


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` per line) in the order of their ranks."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[k] for k in range(len(ranks))]


def byte_chars(data: bytes) -> str:
    """One character per byte."""
    return data.decode("latin-1").translate(_BYTE_CHARS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks."""
    pieces = [_field(1, byte_chars(t).encode()) + _field(2, -float(rank)) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(40, len(tokens))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class PreTokens(dict):
    """Ids of pre-tokens as packed 32-bit integers, encoded when first asked for."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.whole = {t: k for k, t in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))

    def __missing__(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        rank = self.whole.get(data)
        ids = [rank] if rank is not None else self.model.encode(byte_chars(data))
        self[pre_token] = packed = np.array(ids, dtype=np.int32).tobytes()
        return packed


def _encode(batches: Iterator[pa.RecordBatch], tokens, pattern: str, text_at: int) -> Iterator[pa.RecordBatch]:
    split, known = regex.compile(pattern).findall, PreTokens(tokens.value)
    for batch in batches:
        packed = []
        for text in batch.column(text_at).to_pylist():
            if len(known) > REMEMBERED:
                known.clear()
            packed.append(b"".join(map(known.__getitem__, split(text or ""))))
        ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        ids = np.frombuffer(b"".join(packed), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
            names=[*batch.schema.names, "_ids"])


def _decode(batches: Iterator[pa.RecordBatch], tokens, ids_at: int) -> Iterator[pa.RecordBatch]:
    token = tokens.value.__getitem__
    for batch in batches:
        texts = [None if ids is None else b"".join(map(token, ids.tolist()))
                 for ids in batch.column(ids_at).to_numpy(zero_copy_only=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names, "_text"])


def _added(df: DataFrame, work, name: str, kind: T.DataType, temporary: str) -> DataFrame:
    """Run ``work``, which appends a column, and give that column its name."""
    rest = df.columns
    schema = T.StructType([*df.schema.fields, T.StructField(temporary, kind)])
    return df.mapInArrow(work, schema).select(*[c for c in rest if c != name], F.col(temporary).alias(name))


def encode(df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of whole texts as an array; no special tokens.

    Null and empty texts get an empty array. Strings that look like special
    tokens are ordinary text. A column already called ``ids_col`` is replaced;
    all others stay as they are.
    """
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return _added(df, partial(_encode, tokens=tokens, pattern=pattern, text_at=df.columns.index(text_col)),
                  ids_col, T.ArrayType(T.IntegerType()), "_ids")


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; null stays null.

    Any run of ids is valid, so the bytes need not be valid UTF-8.
    """
    tokens = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return _added(df, partial(_decode, tokens=tokens, ids_at=df.columns.index(ids_col)),
                  bytes_col, T.BinaryType(), "_text")
