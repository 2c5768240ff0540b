"""Toxicity scores from two class-conditional Kneser-Ney models.

One character model is learned from toxic documents and one from ordinary ones. Both discount
their own counts and back off to continuation counts shared by the classes, so expressions that
are rare in either class are judged alike by both. A word's evidence is the difference of its
length-normalised log-likelihoods under the two models; a document is as toxic as its most telling
words, so a long text cannot hide a few of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.training import labelled_sample

ORDER = 6
DISCOUNT = 0.75
#: The models are learned from about this many documents of each class at most.
TRAINING_DOCUMENTS = 3_000
#: A document's evidence is the mean over its so many most telling words.
TELLING_WORDS = 3
CACHED_WORDS = 400_000

_words = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> list[str]:
    return _words(text.lower()) if text else []


def word_ngrams(word: str) -> Iterator[str]:
    """For each character of a word with its ends marked: it and up to ORDER - 1 before it."""
    marked = f"^{word}$"
    for end in range(2, len(marked) + 1):
        yield marked[max(0, end - ORDER) : end]


def _contexts(counts: dict[str, int]) -> dict[str, tuple[int, int]]:
    """For each context, the sum of the counts after it and how many characters follow it."""
    found: dict[str, tuple[int, int]] = {}
    for gram, count in counts.items():
        total, kinds = found.get(gram[:-1], (0, 0))
        found[gram[:-1]] = total + count, kinds + 1
    return found


def _continuations(grams: set[str]) -> dict[str, int]:
    """How many different characters precede each shorter n-gram, over all given n-grams."""
    counts: Counter[str] = Counter()
    while grams:
        longer = [gram for gram in grams if len(gram) > 1]
        counts.update(gram[1:] for gram in longer)
        grams = {gram[1:] for gram in longer}
    return dict(counts)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios, toxic over ordinary, of every seen n-gram and of unseen ones by context."""

    seen: dict[str, float]
    unseen: dict[str, float]
    weights: tuple[float, float] = (0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict, repr=False)

    @classmethod
    def from_counts(cls, ordinary: dict[str, int], toxic: dict[str, int]) -> ToxicityModel:
        shared = _continuations(set(ordinary) | set(toxic))
        shared_totals, characters = _contexts(shared), 1 + sum(len(gram) == 1 for gram in shared)

        @cache
        def backed_off(gram: str) -> float:
            lower = backed_off(gram[1:]) if len(gram) > 1 else 1 / characters
            total, kinds = shared_totals.get(gram[:-1], (0, 0))
            return (max(shared.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower

        totals = _contexts(ordinary), _contexts(toxic)

        def chance(gram: str, own: dict[str, int], contexts: dict[str, tuple[int, int]]) -> float:
            total, kinds = contexts.get(gram[:-1], (0, 0))
            lower = backed_off(gram[1:])
            return (max(own.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower

        def backoff(context: str, contexts: dict[str, tuple[int, int]]) -> float:
            total, kinds = contexts.get(context, (0, 0))
            return DISCOUNT * kinds / total if total else 1.0

        return cls(
            {g: math.log(chance(g, toxic, totals[1]) / chance(g, ordinary, totals[0])) for g in {*ordinary, *toxic}},
            {c: math.log(backoff(c, totals[1]) / backoff(c, totals[0])) for c in {*totals[0], *totals[1]}},
        )

    def evidence(self, word: str) -> float:
        """The word's log-likelihood ratio per character."""
        ratios = (self.seen[g] if g in self.seen else self.unseen.get(g[:-1], 0.0) for g in word_ngrams(word))
        return sum(ratios) / (len(word) + 1)

    def document_evidence(self, text: str | None) -> float:
        """Mean evidence of the most telling words; missing ones count as neutral."""
        words = words_of(text)
        found = list(map(self.known.get, words))
        if None in found:
            new = {word: self.evidence(word) for word, known in zip(words, found, strict=True) if known is None}
            found = [new[word] if known is None else known for word, known in zip(words, found, strict=True)]
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
            self.known.update(new)
        return sum(nlargest(TELLING_WORDS, found)) / TELLING_WORDS

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.weights[0] + self.weights[1] * self.document_evidence(text)))))


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic regression, both classes weighing the same."""
    if len(set(labels)) < 2:
        return (-1.0 if not labels.any() else 1.0), 0.0
    columns, weights = np.column_stack([np.ones(len(values)), values]), np.zeros(2)
    balance = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (balance * (labels - chance)) - 0.01 * weights
        curve = (columns * (balance * chance * (1 - chance))[:, None]).T @ columns + 0.01 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from texts with a label (doc_id, toxic); half of a bounded sample counts, half sets the scale.

    Rows without a label are ignored. With no labelled rows every text scores one half.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                for word, times in Counter(words_of(text)).items():
                    for gram in word_ngrams(word):
                        counts[int(toxic == 1)][gram] += times
        for toxic, found in enumerate(counts):
            yield pd.DataFrame({"toxic": toxic, "gram": pd.Series(list(found), dtype=object), "count": list(found.values())})

    sample = labelled_sample(docs, labels, "toxic", documents)
    counted = F.pmod(F.xxhash64(F.lit("counted"), "doc_id"), F.lit(2)) == 0
    parts = sample.where(counted).select("text", "toxic").mapInPandas(count, "toxic int, gram string, count long")
    grams = parts.groupBy("toxic", "gram").agg(F.sum("count").alias("count")).toPandas()
    by_class = [dict(zip(rows["gram"], rows["count"].tolist(), strict=True)) for rows in (grams[grams["toxic"] == c] for c in (0, 1))]
    model = ToxicityModel.from_counts(*by_class)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.document_evidence).astype(float)

    scale = sample.where(~counted).select(evidence(F.coalesce("text", F.lit(""))).alias("evidence"), "toxic").toPandas()
    model.weights = _logistic(scale["evidence"].to_numpy(), scale["toxic"].to_numpy()) if len(scale) else (0.0, 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row with ``score`` from 0 to 1; null and empty texts are scored as without evidence.

    A column already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return docs.withColumn("score", scored(F.coalesce("text", F.lit(""))))
