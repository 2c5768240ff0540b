"""Quality rules: texts whose statistics are outliers within their language and source.

Fixed limits catch the obvious cases. For the rest, the minimum covariance determinant gives each
source of a language a centre and scatter that bad texts cannot distort: starting from medians and
quartiles, the estimates are repeatedly taken from the most central share of the texts. There are two
starts, from the source's own texts and from those of its whole language; the result with the smaller
determinant counts. A text far from the centre by Mahalanobis distance is rejected.

Small sources lean on their language: to the texts of every source are added as many typical texts of
the language as PRIOR_TEXTS says, which matter less the more texts a source has.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.hashing import sequence_hashes, word_hashes

FEWEST_WORDS = 50
CENTRAL_SHARE = 0.75
STEPS = 6
#: Texts of the language that are added to those of each of its sources.
PRIOR_TEXTS = 200
#: The share of normally distributed texts that would be rejected.
REJECTED_SHARE = 1e-7
FEATURES = ("word_length", "symbols", "capitals", "repeats", "line_repeats", "common_word")
#: Each transformed statistic varies by this much at least, so rare small deviations are harmless.
LEAST_SPREAD = np.array([0.05, 0.05, 0.05, 0.12, 0.15, 0.05])

_is_space, _is_symbol, _is_capital = (np.isin(np.arange(256), list(s)) for s in (b" \t\n\x0b\x0c\r", b"#*$%&|<>", range(65, 91)))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, list[float]]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs, and features."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    codes, words = np.frombuffer(data, np.uint8), word_hashes(data)
    n_words, symbols = len(words), int(_is_symbol[codes].sum())
    characters = len(text) - int(_is_space[codes].sum())
    seen, lines, again = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip():
            lines, again = lines + 1, again + (line in seen)
            seen.add(line)
    repeated = 0
    if n_words >= 3:
        _, place, times = np.unique(sequence_hashes(words, 3), return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[place] > 1)
        inside = np.zeros(n_words, bool)
        for offset in range(3):
            inside[found + offset] = True
        repeated = int(inside.sum())
    common = np.unique(words, return_counts=True)[1].max() / n_words if n_words else 0
    shares = (symbols / max(characters, 1), _is_capital[codes].sum() / max(characters, 1), repeated / max(n_words, 1), again / max(lines, 1), common)
    features = [float(np.log(max(characters, 1) / max(n_words, 1))), *(float(np.sqrt(share)) for share in shares)]
    return n_words, characters, symbols, again, repeated, features


def with_statistics(docs: DataFrame) -> DataFrame:
    """Every row with its text's statistics, ``base_failed`` and ``features``; null counts as empty."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "features"]
        for texts in batches:
            yield pd.DataFrame([text_statistics(text) for text in texts], columns=names)

    few = F.col("n_words") < FEWEST_WORDS
    found = docs.withColumn("_found", measured(F.coalesce("text", F.lit("")))).select(*[F.col(f"`{c}`") for c in docs.columns], "_found.*")
    return found.withColumn("base_failed", few | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``features`` from ``centre`` by the inverse scatter."""
    size = len(FEATURES)
    apart = [F.col("features")[i] - F.col("centre")[i] for i in range(size)]
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i + 1)]
    return sum(terms[1:], terms[0])


def _estimate(counts: pd.Series, sums: pd.Series, products: pd.Series) -> pd.DataFrame:
    """Centre, inverse scatter and the scatter's determinant (its logarithm) from sums of features and of their products."""
    rows, size = [], len(FEATURES)
    for count, total, product in zip(counts, sums, products, strict=True):
        centre, scatter = np.array(total) / count, np.zeros((size, size))
        scatter[np.tril_indices(size)] = np.array(product) / count
        scatter = np.tril(scatter) + np.tril(scatter, -1).T - np.outer(centre, centre) + np.diag(LEAST_SPREAD**2)
        rows.append((centre, np.linalg.inv(scatter).ravel(), np.linalg.slogdet(scatter)[1]))
    return pd.DataFrame(rows, columns=["centre", "inverse", "determinant"])


def _squared_limit() -> float:
    """The chi-squared quantile that leaves REJECTED_SHARE above it (Wilson and Hilferty)."""
    part = 2 / (9 * len(FEATURES))
    return len(FEATURES) * (1 - part + NormalDist().inv_cdf(1 - REJECTED_SHARE) * part**0.5) ** 3


def _starts(rows: DataFrame) -> DataFrame:
    """Medians and quartiles of every source (start 0), and those of its language (start 1)."""
    size = len(FEATURES)
    quartiles = [F.percentile_approx(F.col("features")[i], [0.25, 0.5, 0.75]).alias(name) for i, name in enumerate(FEATURES)]
    spread = [F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.349, F.lit(float(least))) for name, least in zip(FEATURES, LEAST_SPREAD, strict=True)]
    inverse = F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("inverse")
    centre = F.array(*[F.col(name)[1] for name in FEATURES]).alias("centre")
    own = rows.groupBy("lang", "source").agg(*quartiles).select("lang", "source", F.lit(0).alias("start"), centre, inverse)
    shared = rows.groupBy("lang").agg(*quartiles).select("lang", F.lit(1).alias("start"), centre, inverse)
    return own.unionByName(rows.select("lang", "source").distinct().join(shared, "lang"))


def source_estimates(rows: DataFrame, folder: str) -> DataFrame:
    """Centre and inverse scatter of ``features`` for each ``lang`` and ``source``, by repeated concentration.

    Every step is two aggregations over all rows, combined before the shuffle, so a source of any
    size is spread over all tasks. The few numbers of each source are kept in the shared folder.
    """
    spark, size, group = rows.sparkSession, len(FEATURES), ["lang", "source", "start"]
    estimate = F.pandas_udf(_estimate, "centre array<double>, inverse array<double>, determinant double")
    feature = [F.col("features")[i] for i in range(size)]
    products = [feature[i] * feature[j] for i in range(size) for j in range(i + 1)]
    totals = {"texts": F.count("*"), **{f"sum_{k}": F.sum(value) for k, value in enumerate([*feature, *products])}}

    def leaning(name: str) -> Column:
        return F.col(name) + PRIOR_TEXTS * F.col(f"lang_{name}") / F.col("lang_texts")

    found = _starts(rows)
    for step in range(STEPS + 1):
        found.write.parquet(path := posixpath.join(folder, f"step-{step}"))
        known = spark.read.parquet(path)
        if step == STEPS:
            best = F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start")).alias("best")
            return known.groupBy("lang", "source").agg(best).select("lang", "source", "best.*")
        placed = rows.join(known, ["lang", "source"]).withColumn("distance", _distance())
        placed.groupBy(*group).agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("limit")).write.parquet(f"{path}-limits")
        central = placed.join(spark.read.parquet(f"{path}-limits"), group).where("distance <= limit")
        central.groupBy(*group).agg(*[total.alias(name) for name, total in totals.items()]).write.parquet(f"{path}-sums")
        sums = spark.read.parquet(f"{path}-sums")
        shared = sums.groupBy("lang", "start").agg(*[F.sum(name).alias(f"lang_{name}") for name in totals])
        values = [leaning(name) for name in totals]
        added = estimate(values[0], F.array(*values[1 : size + 1]), F.array(*values[size + 1 :]))
        found = sums.join(shared, ["lang", "start"]).select(*group, added.alias("own")).select(*group, "own.*")


def judge_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Every row of (doc_id, text, lang, source) with its statistics, ``base_failed`` and ``kept``.

    A null language or source is a value of its own. ``folder`` is a new shared folder for the
    statistics, which are taken once.
    """
    spark = docs.sparkSession
    with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text").write.parquet(path := posixpath.join(folder, "statistics"))
    rows = spark.read.parquet(path)
    keys = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(name) for name in ("lang", "source")]
    rows = rows.select(*[c for c in rows.columns if c not in ("lang", "source")], *keys)
    usual = source_estimates(rows.where("not base_failed").select("lang", "source", "features"), posixpath.join(folder, "estimates"))
    near = F.coalesce(_distance() <= _squared_limit(), F.lit(True))
    return rows.join(usual, ["lang", "source"], "left").withColumn("kept", ~F.col("base_failed") & near)


def quality_report(docs: DataFrame, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits and whether it is kept."""
    return judge_texts(docs, folder).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
