"""Near-duplicate texts: an exact Jaccard join of word shingles by T-occurrence search.

Two texts are linked if their sets of shingles are at least 75 % alike. Texts with equal sets are
one class. Two linked classes share a shingle among the rarest ones of each, so only shingles that
occur in two classes matter, and classes that share none of them fall into separate cells. Inside a
cell, the inverted lists of a class's shingles are searched for classes that occur often enough:
short lists are merged and counted, long ones only probed for the candidates found (DivideSkip).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.batches import bound_batches
from tidyframe.llm.hashing import sequence_hashes, word_hashes
from tidyframe.operators.clusters import connected_components

WIDTH = 5
#: Sets are linked if PART * intersection >= WHOLE * union.
PART, WHOLE = 100, 75
#: A cell is searched in blocks of so many classes.
BLOCK = 8192
#: Classes outside all cells are skipped by a bit table of this many places.
PLACES = 1 << 22
GROUP_SHINGLES = 1 << 18
#: Shingles are listed by so many bits of their hashes, which shortens what is shuffled. Two that then
#: look alike may make a candidate more, never one less.
LISTED_BITS = 48
#: Shingles in more rows than this count as equally common.
MOST_ROWS = (1 << 14) - 1


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, A-Z in lower case; none without words."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    return np.unique(sequence_hashes(words, WIDTH).view(np.int64))


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; zero for the empty set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else 0


def classify(docs: DataFrame) -> DataFrame:
    """Every row's ``n_shingles`` and ``class``, the name of its set."""

    @F.pandas_udf("n_shingles long, class long")
    def named(texts: pd.Series) -> pd.DataFrame:
        sets = map(shingle_set, texts)
        return pd.DataFrame([(len(one), set_name(one)) for one in sets], columns=["n_shingles", "class"])

    return docs.select("doc_id", named(F.coalesce("text", F.lit(""))).alias("set")).select("doc_id", "set.*")


def listed_shingles(docs: DataFrame) -> DataFrame:
    """For each class, all its shingles, and ``room``.

    A linked class lacks at most a quarter of this one's shingles; ``room`` is one more than that,
    less the number of all shingles.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, held, size = set(), [], 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text)
                name = set_name(shingles)
                if name == 0 or name in seen:
                    continue
                seen.add(name)
                short = np.unique(shingles & ((1 << LISTED_BITS) - 1))
                held.append((name, len(shingles) * (PART - WHOLE) // PART + 1 - len(short), short))
                size += len(short)
                if size >= GROUP_SHINGLES:
                    yield table(held)
                    held, size = [], 0
        if held:
            yield table(held)

    def table(rows: list[tuple]) -> pd.DataFrame:
        names, rooms, shingles = zip(*rows, strict=True)
        lengths = [len(one) for one in shingles]
        return pd.DataFrame(
            {"class": np.repeat(names, lengths), "room": np.repeat(rooms, lengths).astype(np.int32), "shingle": np.concatenate(shingles)}
        )

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(listed, "class long, room int, shingle long")


def rare_shingles(docs: DataFrame) -> DataFrame:
    """(class, shingle, weight): for each class that may have a link, enough of its rarest shared shingles.

    Shingles found in one class only cannot be common to two; each of them uses up room. ``weight``
    tells how typical the class is of those it shares shingles with.
    """
    same = Window.partitionBy("shingle")
    found = listed_shingles(docs).select(
        "*", F.count("*").over(same).alias("rows"), F.min("class").over(same).alias("low"), F.max("class").over(same).alias("high")
    )
    rarity = F.shiftleft(F.least("rows", F.lit(MOST_ROWS)), LISTED_BITS) + F.col("shingle")
    shared = found.where("low != high").groupBy("class").agg(
        F.first("room").alias("room"), F.sum("rows").alias("weight"), F.array_distinct(F.sort_array(F.collect_list(rarity))).alias("shared")
    )
    enough = shared.withColumn("take", F.col("room") + F.size("shared")).where("take > 0")
    taken = enough.select("class", "weight", F.explode(F.slice("shared", F.lit(1), F.col("take"))).alias("one"))
    return taken.select("class", "weight", F.col("one").bitwiseAND((1 << LISTED_BITS) - 1).alias("shingle"))


def _required(size: int, other: np.ndarray) -> np.ndarray:
    """The least intersection of linked sets of these sizes."""
    return -(-WHOLE * (size + other) // (PART + WHOLE))


class Lists:
    """Inverted lists over the sets of one block, and the groups found so far."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray):
        self.sizes = np.array([len(one) for one in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owners, shingles))
        self.shingles, self.starts = np.unique(shingles[order], return_index=True)
        self.owners, self.ends = owners[order], np.append(self.starts[1:], len(order))
        self.groups = groups

    def search(self, own: np.ndarray, group: int) -> np.ndarray:
        """Sets of other groups that share enough shingles with ``own``, by DivideSkip."""
        place = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        place = place[self.shingles[place] == own]
        least = -(-WHOLE * len(own) // PART)
        if len(place) < least:
            return np.zeros(0, np.int64)
        lengths = self.ends[place] - self.starts[place]
        place = place[np.argsort(lengths, kind="stable")]
        short = len(place) - least + 1
        merged = np.concatenate([self.owners[self.starts[p] : self.ends[p]] for p in place[:short]])
        counts = np.bincount(merged, minlength=len(self.sizes))
        required = _required(len(own), self.sizes)
        left = len(place) - short
        near = np.flatnonzero((counts > 0) & (counts + left >= required) & (self.groups != group))
        for p in place[short:]:
            if not len(near):
                break
            left -= 1
            owners = self.owners[self.starts[p] : self.ends[p]]
            at = np.minimum(np.searchsorted(owners, near), len(owners) - 1)
            counts[near] += owners[at] == near
            near = near[counts[near] + left >= required[near]]
        return near


def link_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the groups of one block to each other or, if there are any, to the visiting classes.

    Typical classes are searched first; once two classes are in one group, they are not compared.
    """
    rows = rows.sort_values(["visits", "weight", "class"], ascending=[True, False, True])
    sets = [np.frombuffer(one, np.int64) for one in rows["shingles"]]
    names, labels = rows["class"].to_numpy(), np.unique(rows["component"], return_inverse=True)[1]
    inside = int((~rows["visits"]).sum())
    if not inside:
        return pd.DataFrame({"class": [], "other": []}, dtype="int64")
    lists, links = Lists(sets[:inside], labels[:inside]), []
    for at in range(inside if inside < len(sets) else 0, len(sets)):
        near = lists.search(sets[at], labels[at])
        for other in near[np.unique(labels[near], return_index=True)[1]]:
            links.append((names[at], names[other]))
            labels[labels == labels[other]] = labels[at]
    return pd.DataFrame(links, columns=["class", "other"], dtype="int64")


def class_sets(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """(class, shingles as bytes) of the classes in ``cells`` and a few others."""
    places = cells.select(F.pmod("class", F.lit(PLACES)).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)
    wanted = np.zeros(PLACES, bool)
    wanted[places] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, seen = np.unpackbits(shared.value), set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                name = set_name(shingles)
                if name and wanted[name % PLACES] and name not in seen:
                    seen.add(name)
                    rows.append((name, shingles.tobytes()))
            yield pd.DataFrame({"class": np.array([r[0] for r in rows], np.int64), "shingles": pd.Series([r[1] for r in rows], dtype=object)})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(packed, "class long, shingles binary")


def visiting_rows(large: DataFrame) -> DataFrame:
    """The classes of every block, once for each other block of the cell with visitors, and those visitors.

    Classes in the same component as their cell's typical class do not visit. Rows are grouped by
    ``cell``, ``block`` and ``home``, the block the visitors come from, so a group holds two blocks at most.
    """
    centres = large.where("class = typical").select("cell", F.col("component").alias("centre"))
    apart = large.join(centres, "cell").where("component != centre").drop("centre")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    visitors = apart.withColumn("home", F.col("block")).withColumn("block", F.explode(others)).withColumn("visits", F.lit(True))
    homes = apart.select("cell", F.col("block").alias("home")).distinct()
    visited = large.join(homes, "cell").where("block != home").withColumn("visits", F.lit(False))
    return visited.unionByName(visitors)


def class_links(docs: DataFrame, folder: str) -> DataFrame:
    """Links (class, other) that connect every pair of linked classes, directly or through others.

    Cells of more than BLOCK classes are searched block by block, each with the cell's most typical
    class. What that class does not connect then visits every other block of its cell.
    """
    spark = docs.sparkSession
    rare_shingles(docs).write.parquet(posixpath.join(folder, "rare"))
    rare = spark.read.parquet(posixpath.join(folder, "rare"))
    stars = rare.select("class", F.min("class").over(Window.partitionBy("shingle")).alias("other")).where("class != other")
    cells = connected_components(stars, "class", "other", "cell").join(rare.select("class", "weight").distinct(), "class")
    sizes = cells.groupBy("cell").agg(F.count("*").alias("classes"), F.max_by("class", F.struct("weight", "class")).alias("typical"))
    blocks = F.ceil(F.col("classes") / BLOCK).cast("int")
    cells = cells.join(sizes.withColumn("blocks", blocks), "cell").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    cells.write.parquet(posixpath.join(folder, "cells"))
    cells = spark.read.parquet(posixpath.join(folder, "cells"))
    class_sets(docs, cells).join(cells, "class").dropDuplicates(["class"]).write.parquet(posixpath.join(folder, "sets"))
    sets = spark.read.parquet(posixpath.join(folder, "sets"))

    def searched(rows: DataFrame) -> DataFrame:
        columns = rows.select("cell", "block", "home", "class", "weight", "shingles", "component", "visits")
        return columns.groupBy("cell", "block", "home").applyInPandas(lambda one: link_block(one), "class long, other long")

    every = F.when(F.col("class") == F.col("typical"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = sets.withColumn("block", F.explode(every)).withColumn("component", F.col("class")).withColumn("visits", F.lit(False))
    searched(placed.withColumn("home", F.col("block"))).write.parquet(posixpath.join(folder, "links"))
    links = spark.read.parquet(posixpath.join(folder, "links"))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    known = connected_components(links, "class", "other")
    large = large.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    return links.unionByName(searched(visiting_rows(large)))


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Per row: ``n_shingles`` and ``component_id``, the smallest doc_id it is linked to, itself included.

    Texts without words are linked with nothing. ``folder`` is a new shared folder for the steps.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    classify(docs).write.parquet(posixpath.join(folder, "classes"))
    rows = spark.read.parquet(posixpath.join(folder, "classes"))
    components = connected_components(class_links(docs, folder), "class", "other")
    first = rows.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    first = first.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = first.join(smallest, "component").select("class", "component_id")
    found = rows.join(labels, "class", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
