"""Hard negatives for contrastive training, mined exactly by pruning on single coordinates.

Vectors are kept in blocks, and inside a block in buckets of similar length. A bucket holds a sorted
list of every coordinate of its vectors, scaled to length one. A score that an anchor still needs
gives a least cosine for the bucket, and with it a range of values that each coordinate of a match
can have. The ranges of the anchor's largest coordinates, its focus, are looked up in the sorted
lists and intersected; only what is left is multiplied out. Anchors are compared with all vectors,
block by block, so no task holds more than one block and a bounded set of anchors.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.batches import bound_batches

#: Components in a block of vectors and in a set of anchors.
BLOCK_VALUES, ANCHOR_VALUES = 1 << 21, 1 << 16
#: Vectors in a bucket, and coordinates in an anchor's focus.
BUCKET, FOCUS = 4096, 3
#: Added to the ranges, against rounding.
SLACK = 1e-6
LEAST, GREATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor long, anchor_id long, label long, wanted int, vec_id long, score long"


class Bucket:
    """Vectors of similar length: values, ids, labels and keys, with a sorted list of each coordinate."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray, keys: np.ndarray):
        self.values, self.ids, self.labels, self.keys = values, ids, labels, keys
        self.longest, self.shortest = lengths.max(), lengths.min()
        units = (values / np.where(lengths > 0, lengths, 1)[:, None]).T
        self.order = np.argsort(units, axis=1)
        self.lists = np.take_along_axis(units, self.order, axis=1)
        self.places = np.empty_like(self.order)
        np.put_along_axis(self.places, self.order, np.arange(len(ids))[None, :], axis=1)

    def cosine(self, length: float, score: float) -> float:
        """The least cosine with an anchor of this length that can give the score; over 1 if none can."""
        reach = length * (self.longest if score > 0 else self.shortest)
        if reach == 0:
            return 2.0 if score > 0 else -1.0
        return score / reach

    def scores(self, near: np.ndarray, anchor: np.ndarray, length: float) -> np.ndarray:
        """Inner products with an anchor of this length, in whole numbers where doubles would round."""
        kind = np.float64 if length * self.longest < 2**53 else np.int64
        return (self.values[near].astype(kind, copy=False) @ anchor.astype(kind)).astype(np.int64)

    def feasible(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Positions of the vectors whose focus coordinates all lie in their feasible ranges.

        Two unit vectors at an angle a at most have coordinates whose arc cosines differ by a at most.
        """
        widest = np.arccos(np.clip(cosine, -1, 1))
        angles = np.arccos(np.clip(unit[focus], -1, 1))
        lows = np.cos(np.minimum(angles + widest, np.pi)) - SLACK
        highs = np.cos(np.maximum(angles - widest, 0)) + SLACK
        ranges = [np.searchsorted(self.lists[f], (low, high)) for f, low, high in zip(focus, lows, highs, strict=True)]
        narrow, *others = sorted(range(len(focus)), key=lambda k: ranges[k][1] - ranges[k][0])
        left = self.order[focus[narrow], ranges[narrow][0] : ranges[narrow][1]]
        for k in others:
            places = self.places[focus[k], left]
            left = left[(places >= ranges[k][0]) & (places < ranges[k][1])]
        return left


def unpack(row: dict, width: int) -> tuple[np.ndarray, ...]:
    """Values, ids, labels and keys of packed vectors."""
    keys, ids, labels = (np.frombuffer(row[name], np.int64) for name in ("keys", "ids", "labels"))
    return np.frombuffer(row["values"], np.float64).reshape(len(ids), width), ids, labels, keys


def buckets(values: np.ndarray, ids: np.ndarray, labels: np.ndarray, keys: np.ndarray) -> list[Bucket]:
    """The vectors of one block in buckets, the longest first."""
    lengths = np.sqrt(np.square(values).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = (order[at : at + BUCKET] for at in range(0, len(order), BUCKET))
    return [Bucket(values[part], lengths[part], ids[part], labels[part], keys[part]) for part in parts]


def search(anchor: np.ndarray, key: int, label: int, wanted: list[tuple[int, int]], most: int, alike: bool, block: list[Bucket]) -> list[tuple]:
    """For each wanted range of scores, the block's first ``most`` vectors in it, as (ids, scores).

    Only vectors of the anchor's label are taken if ``alike``, only those of others if not; never the
    anchor itself. The greatest scores come first, ties by the smaller id.
    """
    length = float(np.sqrt(np.square(anchor).sum()))
    unit = anchor / (length or 1)
    focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
    floors = [low for low, _ in wanted]
    for bucket in block:
        least = min((floor for floor, (low, high) in zip(floors, wanted, strict=True) if low <= high), default=GREATEST)
        cosine = bucket.cosine(length, float(least))
        if cosine > 1 + SLACK:
            continue
        near = bucket.feasible(unit, focus, cosine)
        near = near[((bucket.labels[near] == label) == alike) & (bucket.keys[near] != key)]
        scores = bucket.scores(near, anchor, length)
        for number, (_, high) in enumerate(wanted):
            fits = (scores >= floors[number]) & (scores <= high)
            if not fits.any():
                continue
            ids = np.concatenate([best[number][0], bucket.ids[near[fits]]])
            found = np.concatenate([best[number][1], scores[fits]])
            first = np.lexsort((ids, -found))[:most]
            best[number] = ids[first], found[first]
            if len(first) == most:
                floors[number] = int(found[first[-1]])
    return best


def pack_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """Blocks of vectors as whole numbers, floor(``scale`` * component); every vector gets a key of its own."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch) * width
            if size >= BLOCK_VALUES:
                yield one(held, key)
                key, held, size = key + size // width, [], 0
        if held:
            yield one(held, key)

    def one(held: list[pd.DataFrame], key: int) -> pd.DataFrame:
        rows = pd.concat(held)
        values = np.floor(scale * np.stack(rows["vector"]).astype(np.float64))
        columns = {"values": values, "ids": rows["vec_id"].to_numpy(np.int64), "labels": rows["label"].to_numpy(np.int64)}
        columns["keys"] = key + np.arange(len(rows), dtype=np.int64)
        return pd.DataFrame({"block": [key]} | {name: [column.tobytes()] for name, column in columns.items()})

    return rows.mapInPandas(packed, "block long, values binary, ids binary, labels binary, keys binary")


def pick_anchors(blocks: DataFrame, width: int, every: int) -> DataFrame:
    """The vectors whose id is divisible by ``every``, one row each: anchor (its key), anchor_id, label, values."""

    def picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                values, ids, labels, keys = unpack(row, width)
                own = ids % every == 0
                yield pd.DataFrame({"anchor": keys[own], "anchor_id": ids[own], "label": labels[own], "values": [one.tobytes() for one in values[own]]})

    return blocks.mapInPandas(picked, "anchor long, anchor_id long, label long, values binary")


def search_blocks(anchors: DataFrame, blocks: DataFrame, width: int, most: int, alike: bool) -> DataFrame:
    """For each anchor and range in ``wanted``, its first ``most`` vectors in all blocks, with their ``rank``.

    Anchors are packed in bounded sets and every set meets every block once. A block keeps ``most``
    vectors for each range, so what is ranked at the end grows with the anchors and blocks alone.
    """
    sets = F.ceil(F.lit(anchors.count() * width / ANCHOR_VALUES)).cast("int")
    row = F.struct("anchor", "anchor_id", "label", "values", "wanted")
    packed = anchors.groupBy(F.pmod(F.xxhash64("anchor"), F.greatest(sets, F.lit(1))).alias("set")).agg(F.collect_list(row).alias("anchors"))
    names = [one.block for one in blocks.select("block").collect()]
    visits = packed.withColumn("block", F.explode(F.lit(names).cast("array<long>"))).select("block", "anchors")

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, block = None, []
        for batch in batches:
            for row in batch.to_dict("records"):
                if row["block"] != name:
                    name, block = row["block"], buckets(*unpack(row, width))
                found = []
                for one in row["anchors"]:
                    wanted = [(each["low"], each["high"]) for each in one["wanted"]]
                    values = np.frombuffer(one["values"], np.float64)
                    for number, (ids, scores) in enumerate(search(values, one["anchor"], one["label"], wanted, most, alike, block)):
                        found += [(one["anchor"], one["anchor_id"], one["label"], number, *pair) for pair in zip(ids.tolist(), scores.tolist(), strict=True)]
                yield pd.DataFrame(found, columns=["anchor", "anchor_id", "label", "wanted", "vec_id", "score"])

    found = blocks.join(visits, "block").mapInPandas(searched, FOUND)
    order = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, folder: str, every: int = 100, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and positive among ``rows`` (vec_id, embedding, label).

    Anchors are the vectors whose id is divisible by ``every``, positives an anchor's first other
    vectors of its label, negatives the first vectors of other labels that score between ``band``
    percent of the positive. Scores are inner products of floor(``scale`` * component); greater ones
    come first, ties by the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a null, NaN or infinite component, take no part.
    Components that a shorter vector lacks count as zero. Repeated rows are vectors of their own: a copy
    of an anchor is its positive, and repeated anchors repeat their results. ``folder`` is a new shared
    folder for the steps.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    width, count = usable.agg(F.max(F.size("embedding")), F.count("*")).head()
    width = width or 1
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    vector = F.when(F.size("embedding") == width, F.col("embedding").cast("array<double>")).otherwise(F.concat("embedding", missing))
    spread = max(spark.sparkContext.defaultParallelism, -(-count * width // BLOCK_VALUES))
    whole = usable.select("vec_id", "label", vector.alias("vector")).repartition(spread)
    pack_vectors(whole, width, scale).write.parquet(path := posixpath.join(folder, "blocks"))
    blocks = spark.read.parquet(path)
    pick_anchors(blocks, width, every).write.parquet(path := posixpath.join(folder, "anchors"))
    anchors = spark.read.parquet(path)

    def between(low: F.Column, high: F.Column) -> F.Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    any_score = F.array(between(F.lit(LEAST), F.lit(GREATEST)))
    search_blocks(anchors.withColumn("wanted", any_score), blocks, width, positives, True).write.parquet(path := posixpath.join(folder, "positives"))
    chosen = spark.read.parquet(path).select("anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * F.lit(share) for share in band)
    limits = F.struct("place", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    ranges = chosen.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(limits)), lambda one: between(one["low"], one["high"])).alias("wanted"))
    found = search_blocks(anchors.join(ranges, "anchor"), blocks, width, negatives, False).withColumn("place", F.col("wanted") + 1)
    return found.join(chosen, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
