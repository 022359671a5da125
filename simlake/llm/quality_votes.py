"""Text quality by a vote of the nearest labelled documents.

Texts are described by their words, hashed to a fixed number of terms, by how often short
sequences of character kinds occur and by how often a word repeats the one before it. A
singular value decomposition of a bounded labelled sample gives latent directions. One task
computes them, so Spark's driver receives only the finished model; every
document is compared with every sample document by cosine in that space, in blocks, and
the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LABEL = 2000
DIRECTIONS = 64
NEIGHBOURS = 25
BLOCK = 1024
NEUTRAL_SCORE = 0.5
# Kinds of bytes: 0 other ASCII, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end,
# 6 sentence punctuation, 7 symbols, 8 parts of non-ASCII characters.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"?()-", b"#*$%&|<>"], 1):
    KINDS[list(_bytes)] = _kind
KINDS[128:] = 8
# Shares of words equal to the word before them; each passed share counts as a term.
REPEAT_SHARES = np.array([0.02, 0.05, 0.15, 0.4])
N_SHAPES = 9**3 + len(REPEAT_SHARES)
N_WORDS = 2048
N_TERMS = N_SHAPES + N_WORDS


def term_counts(text: str | None) -> np.ndarray:
    """Occurrences of each sequence of three character kinds in a thousand characters, marks
    for repeated words, then occurrences of each hashed word in a thousand words."""
    data = (text or "").encode()
    kinds, words = KINDS[np.frombuffer(data, np.uint8)], data.lower().split()
    shapes = np.bincount(kinds[:-2] * 81 + kinds[1:-1] * 9 + kinds[2:], minlength=N_SHAPES) * (1000 / max(len(data), 1))
    shapes[9**3 :] = 100 * (sum(map(eq, words, words[1:])) > REPEAT_SHARES * len(words))
    hashed = np.fromiter(map(crc32, words), np.int64, len(words)) % N_WORDS
    return np.concatenate([shapes, np.bincount(hashed, minlength=N_WORDS) * (1000 / max(len(words), 1))]).astype(np.float32)


class VotingModel:
    """Latent vectors and labels of the sample, and what maps a text to such a vector."""

    PARTS = ("labels", "rarity", "directions", "vectors")

    def __init__(self, labels: np.ndarray, rarity: np.ndarray, directions: np.ndarray, vectors: np.ndarray | None = None):
        self.labels, self.rarity, self.directions, self.vectors = labels, rarity, directions, vectors

    @classmethod
    def train(cls, terms: np.ndarray, labels: np.ndarray) -> VotingModel:
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = np.log1p(terms) * rarity
        # The right singular vectors are the eigenvectors of this small matrix, largest last.
        model = cls(labels.astype(np.float32), rarity, np.linalg.eigh(weighted.T @ weighted)[1][:, -DIRECTIONS:])
        model.vectors = model.latent(terms)
        return model

    def latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = (np.log1p(terms) * self.rarity) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of the nearest documents' similarity that belongs to label 1."""
        cosine = self.latent(terms) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8 + 1e-9
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(labelled: DataFrame, documents: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> VotingModel:
    """Fit on at most ``sample_per_label`` documents of each label, chosen by a hash of their id.

    ``labelled`` has ``doc_id`` and ``label`` (0 or 1; others and nulls are ignored),
    ``documents`` has ``doc_id`` and ``text``. Without any labelled document, as with empty
    tables, the model gives every text ``NEUTRAL_SCORE``.
    """
    picks = [labelled.where(F.col("label") == label).select("doc_id", "label").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for label in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picks[0].unionByName(picks[1])), "doc_id")

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_counts(t).astype(np.float16).tobytes())

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("label", "ascending")])
            counts = np.stack([np.frombuffer(t.as_py(), np.float16) for t in rows["terms"]])
            model = VotingModel.train(counts.astype(np.float32), rows["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({k: [getattr(model, k).astype(np.float32).tobytes()] for k in VotingModel.PARTS})

    terms_of_all = sample.select("doc_id", "label", terms("text").alias("terms")).repartition(1)
    found = terms_of_all.mapInArrow(train, ", ".join(f"{k} binary" for k in VotingModel.PARTS)).collect()
    if not found:
        return VotingModel(np.array([NEUTRAL_SCORE], np.float32), np.ones(N_TERMS, np.float32), np.zeros((N_TERMS, DIRECTIONS), np.float32), np.zeros((1, DIRECTIONS), np.float32))
    labels, rarity, directions, vectors = (np.frombuffer(part, np.float32) for part in found[0])
    return VotingModel(labels, rarity, directions.reshape(N_TERMS, -1), vectors.reshape(len(labels), -1))


def quality_score(text: Column, model: VotingModel) -> Column:
    """Score from 0 to 1 of whole texts, higher where label 1 is likelier; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [model.score(np.stack([term_counts(t) for t in texts[i : i + BLOCK]])) for i in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate([np.empty(0), *blocks]))

    return score(text)
