"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by the kinds of characters that follow each other and by how often its words
repeat. A truncated singular value decomposition of labelled texts turns these counts into short
vectors. Every document is compared with all labelled vectors, in blocks, and the labels of the
nearest ones vote with their cosine similarity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.hashing import word_hashes
from tidyframe.llm.training import labelled_sample

TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15
#: The labelled vectors are those of about this many documents of each label at most.
TRAINING_DOCUMENTS = 2_000
BLOCK = 512
PIECE = 1 << 20

_kinds = np.full(256, 0, np.int64)
for _kind, _members in enumerate((string.ascii_uppercase, string.digits, " \t", "\n\r", *string.punctuation), 1):
    _kinds[list(_members.encode())] = _kind


def term_counts(text: str | None) -> np.ndarray:
    """Hashed counts of three-character shapes, then of words that repeat the one before, an earlier one or none."""
    data, counts = (text or "").encode("utf-8", "replace"), np.zeros(TERMS)
    for at in range(0, len(data), PIECE):
        kinds = _kinds[np.frombuffer(data[at : at + PIECE + 2], np.uint8)]
        shapes = (kinds[:-2] * 64 + kinds[1:-1]) * 64 + kinds[2:]
        counts[: TERMS - 3] += np.bincount(shapes * 0x9E3779B1 % (1 << 31) % (TERMS - 3), minlength=TERMS - 3)
    words = word_hashes(data)
    if len(words):
        echoes = int((words[1:] == words[:-1]).sum())
        distinct = len(np.unique(words))
        counts[-3:] = echoes, len(words) - distinct - echoes, distinct
    return counts


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled unit vectors and the projection that makes them from term counts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        table = _damped(counts) * weights
        values, axes = np.linalg.eigh(table.T @ table)
        projection = (weights[:, None] * axes[:, np.argsort(-values)[:DIMENSIONS]]).astype(np.float32)
        return cls(projection, _unit(_damped(counts) @ projection), labels.astype(np.float32))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        nearest = min(NEIGHBOURS, len(self.labels))
        likeness = _unit(_damped(np.array([term_counts(text) for text in texts])) @ self.projection) @ self.vectors.T
        best = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
        votes = np.clip(np.take_along_axis(likeness, best, axis=1), 1e-3, 1) ** 8
        return np.clip((votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def _damped(counts: np.ndarray) -> np.ndarray:
    """Square roots of each term's share of its text, so long texts and common terms don't dominate."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> NeighbourVote:
    """Learn from texts with a label (doc_id, quality), a bounded sample of them; null labels are ignored."""

    @F.pandas_udf("array<double>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(term_counts)

    sample = labelled_sample(docs, labels, "quality", documents).orderBy("doc_id")
    found = sample.select(counted(F.coalesce("text", F.lit(""))).alias("counts"), "quality").toPandas()
    counts = np.array(found["counts"].tolist()).reshape(-1, TERMS)
    return NeighbourVote.from_counts(counts, found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """Every row with ``score`` from 0 to 1; null counts as empty text.

    A column already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [shared.value.score(texts[at : at + BLOCK].tolist()) for at in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else [], dtype=float)

    return docs.withColumn("score", scored(F.coalesce("text", F.lit(""))))
