"""Byte-level BPE tokens by way of a sentencepiece model.

A vocabulary of ranked byte strings becomes a sentencepiece BPE model: each byte is
written as one printable character, each entry is a piece, and its score is its negative
rank, so sentencepiece merges in rank order. Text is first split by the vocabulary's
pattern, and each match is encoded for itself. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# How public byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 200_000
PORTION_CHARS = 1 << 20
# One visible character for each byte.
LETTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank on each line), in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must be gapless from 0")
    return [token for _, token in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: a varint, a float or a length-delimited value."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """The serialised sentencepiece model: pieces with scores, BPE as the model type, and a
    normaliser that changes nothing. Piece ids are ranks; the unknown piece comes last."""
    pieces = [_field(1, "".join(LETTERS[b] for b in token).encode()) + _field(2, -float(rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(40, len(tokens))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encoder for one vocabulary; words seen before come from a bounded cache."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode unknown words in one call, as each call has a cost of its own."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        # UTF-8 has no byte 255, so it can part the words while all are rewritten at once.
        shown = b"\xff".join(map(str.encode, new)).decode("latin-1").translate(LETTERS).split(LETTERS[255]) if new else []
        ids = self.model.encode(shown, num_threads=1)
        self.known.update(zip(new, (array("i", i).tobytes() for i in ids), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        words = [self.split(t) for t in texts]
        self._learn(set().union(*words))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """Texts by turns, null as empty, in lists of bounded length (but for single long texts)."""
    held, length = [], 0
    for t in texts:
        held.append(t.as_py() or "")
        length += len(held[-1])
        if length > PORTION_CHARS:
            yield held
            held, length = [], 0
    if held:
        yield held


def encode_text(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of whole texts as ``array<int>``; null and empty texts give an empty array."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(tokens, pattern)
        for texts in batches:
            ids = [i for portion in _portions(texts) for i in bpe.encode(portion)]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decode_ids(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes of each array of token ids; null gives null."""
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, a.values.to_numpy().tolist())) if a.is_valid else None for a in arrays], pa.binary())

    return decode(ids)
