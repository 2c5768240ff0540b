"""Benchmark decontamination: find passages of test items inside training texts.

Test items are cut into windows of consecutive normalised words. Their hashes form a broadcast
set that every window of every training text is looked up in; a hit counts once the words
themselves agree.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.names import unused_names
from tidyframe.operators.joins import settled

WINDOW = 13
#: A text is contaminated when benchmark passages cover at least one in this many of its words.
CONTAMINATED_ONE_IN = 20
#: Windows are broadcast up to this many bytes of words; beyond it Spark shuffles both sides.
BROADCAST_BYTES = 32 << 20

#: Between words stand ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in order: runs of ASCII letters, digits and all non-ASCII characters, case kept."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def lowered(words: Column) -> Column:
    """The words with A-Z in lower case and every other character unchanged."""
    return F.transform(words, lambda word: F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Distinct (item_id, length, window, hash); an item shorter than ``width`` is one window."""
    items = benchmark.select("item_id", lowered(words_of(F.col("text"))).alias("item")).where(F.size("item") > 0)
    length = F.least(F.size("item"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("item") - length + 1)
    return (
        items.select("item_id", "item", length.alias("length"), F.explode(starts).alias("start"))
        .select("item_id", "length", F.slice("item", F.col("start"), F.col("length")).alias("window"))
        .distinct()
        .withColumn("hash", F.xxhash64("window"))
    )


def _runs(words: Column, width: Column, starts: Column, found: Callable[[Column, Column], Column]) -> Column:
    """``found(start, hash)`` for the run of ``width`` words at each start, hashed in upper case."""
    return F.transform(starts, lambda start: found(start, F.xxhash64(F.upper(F.array_join(F.slice(words, start, width), " ")))))


def _blocks(words: Column, length: int) -> Column:
    """Consecutive blocks of half the window's length, each with the words that windows around it can hold."""
    block = (length + 1) // 2

    def around(start: Column, run: Column) -> Column:
        first = F.greatest(start - (length - block), F.lit(1))
        return F.struct(run.alias("run"), F.lit(length).alias("length"), first.alias("first"), F.slice(words, first, start - first + length).alias("near"))

    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - block + 1, F.lit(1)), F.lit(block))
    return _runs(words, F.lit(block), starts, around)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Occurrences of benchmark windows: the row's ``key``, first word from 0, length and item.

    Any window in a text holds a whole block of the text's words, if blocks have half its length. So
    only blocks are looked up in the hash set of all word runs of that length in the windows; around
    each block found, the windows themselves are compared. Upper case never separates words that are
    equal in lower case. Every block carries only the words around it, so time grows with a text's
    length alone.

    An occurrence may be listed twice. Windows are broadcast if their words are few enough.
    """
    windows = benchmark_windows(benchmark, width)
    size = windows.agg(F.sum(F.octet_length(F.array_join("window", " "))), F.collect_set("length")).head()
    small = (size[0] or 0) <= BROADCAST_BYTES
    half = F.floor((F.col("length") + 1) / 2).cast("int")
    every_start = F.sequence(F.lit(1), F.col("length") - half + 1)
    known = windows.select(F.explode(_runs(F.col("window"), half, every_start, lambda _, run: run)).alias("run")).distinct()

    texts = docs.select("key", words_of(F.col("text")).alias("words"))
    blocks = texts.select("key", F.explode(F.concat(*[_blocks(F.col("words"), n) for n in sorted(size[1]) or [width]])).alias("block"))
    near = blocks.select("key", "block.*").join(F.broadcast(known) if small else known, "run", "left_semi")
    starts = F.when(F.size("near") >= F.col("length"), F.sequence(F.lit(0), F.size("near") - F.col("length")))
    at = near.select("key", "near", "length", "first", F.explode(starts).alias("start"))
    found = at.select("key", (F.col("first") + F.col("start") - 1).alias("at"), lowered(F.slice("near", F.col("start") + 1, F.col("length"))).alias("here"))
    found = found.withColumn("hash", F.xxhash64("here"))
    sought = windows.select("hash", "window", "item_id")
    hits = found.join(F.broadcast(sought) if small else sought, "hash").where(F.col("here") == F.col("window"))
    return hits.select("key", "at", F.size("here").alias("length"), "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every row with ``n_words``, ``n_hit``, ``items`` and ``contaminated``, which replace columns of these names.

    A word is hit if any occurrence of a benchmark window covers it. Null and empty texts have no
    words and are clean. Rows are matched by the hash of their text, so null or repeated ids and
    repeated rows are all kept, and copies are counted once.
    """
    key, hit, items = unused_names(docs, "key", "hit", "items_found")
    text_key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    spans = find_passages(docs.select(text_key.alias("key"), "text"), benchmark, width).groupBy("key").agg(
        F.collect_set(F.struct("at", "length")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    hits = spans.select(F.col("key").alias(key), F.size(F.array_distinct(covered)).cast("long").alias(hit), F.sort_array("items").alias(items))
    return (
        docs.withColumns({key: text_key, "n_words": F.size(words_of(F.col("text"))).cast("long")})
        .join(settled(hits), key, "left")
        .withColumn("n_hit", F.coalesce(hit, F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce(items, F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))
        .drop(key, hit, items)
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those covered by benchmark passages, and the items they come from."""
    return contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
