"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters. A text gets the
language whose profile ranks the text's own frequent n-grams most alike, measured by the summed
out-of-place distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.batches import bound_batches
from tidyframe.llm.training import bounded_sample

PROFILE_SIZE = 400
#: The profiles are learned from about this many documents of each language at most.
TRAINING_DOCUMENTS = 2_000
UNKNOWN = "und"
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _count_piece(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 1)
    codes = np.concatenate([[1], codes, [1]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] != 1) | (codes[:-1] != 1)])]
    pairs = codes[:-1] | codes[1:] << 21
    triples = pairs[:-1] | codes[2:] << 42
    return np.unique(np.concatenate([codes[codes != 1], pairs, triples[codes[1:-1] != 1]]), return_counts=True)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's lower-cased letters, packed into integers, and their counts.

    Runs of other characters count as one word boundary. Long texts are counted in pieces.
    """
    if len(text) <= PIECE:
        return _count_piece(text)
    return merge_counts([_count_piece(text[at : at + PIECE]) for at in range(0, len(text), PIECE)])


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of n-grams that occur in several parts."""
    grams, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([part[1] for part in parts]), len(grams)).astype(np.int64)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in the order of their codes."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """``ranks[g, l]`` is the rank of n-gram ``grams[g]`` in language ``l``, or ``size`` if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and one minus its distance as a share of the largest possible."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        own = _ranked(*count_ngrams(text), self.size)
        if not (own >> 21 == 0).any():
            return UNKNOWN, 0.0
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[place] == own)[:, None], self.ranks[place], self.size)
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = apart.sum(axis=0) / (self.size * len(own))
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS) -> Profiles:
    """Profiles of every language in ``lang``, from a bounded sample of rows with text and language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                parts = [count_ngrams(text) for text in texts]
                totals[language] = merge_counts([*parts, totals[language]] if language in totals else parts)
        for language, (grams, counts) in totals.items():
            yield pd.DataFrame({"lang": language, "gram": grams, "count": counts})

    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(known.select("doc_id", "lang", "text"), "lang", documents)
    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, count long")
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    best = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).withColumn("rank", F.row_number().over(order) - 1)
    rows = best.where(F.col("rank") < size).select("lang", "gram", "rank").toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    grams, place = np.unique(rows["gram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    ranks[place, np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))] = rows["rank"]
    return Profiles(languages, grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Every row with ``lang_pred`` and ``score``; texts that are null or without letters are ``und``.

    Columns already named so are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.identify(text) for text in texts], columns=["lang", "score"])

    found = docs.withColumn("_found", identified("text"))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
