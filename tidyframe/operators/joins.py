"""Reference-data joins: orphans, enrichment and as-of rate lookups.

Join strategy rules used here:

* Spark decides by size in bytes, at run time too, whether a side is broadcast;
* the larger side is aggregated before a join whenever the result only needs
  per-key totals (orphan reports);
* one customer may hold a large share of the rows: Spark's adaptive execution
  splits such a key over several tasks, if both sides come straight from a
  shuffle; a side that is aggregated on the key is therefore :func:`settled`.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.functions.columns import col

DAY_MICROS = 86_400_000_000


def orphan_keys(facts: DataFrame, dimension: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Per non-null fact key that the dimension lacks: the given aggregates.

    Facts are aggregated per key first (partial aggregation absorbs hot keys),
    so the anti join sees one row per key.
    """
    per_key = facts.filter(col(key).isNotNull()).groupBy(col(key)).agg(*aggs)
    return per_key.join(dimension.select(col(key)), on=key, how="left_anti")


def rows_without_match(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose key equals no key of ``other`` (only the key column of ``other`` is read)."""
    return rows.join(other.select(col(key)), on=key, how="left_anti")


def settled(side: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder.

    An aggregated side is already dealt out by its key, so a join would reuse that and leave all
    facts of a hot key to one task. A settled side is shuffled again, and then Spark can split them.
    """
    return side.checkpoint()


def left_lookup(facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of a dimension with one row per key to every fact row.

    It is a plain left join: Spark broadcasts a small dimension and otherwise splits the fact rows
    of a hot key over several tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    picked = dimension.select(*[col(c) for c in (*keys, *columns)])
    return facts.join(picked, on=keys, how="left").select(*[col(c) for c in (*facts.columns, *columns)])


def asof_rates(
    facts: DataFrame,
    rates: DataFrame,
    key: str,
    fact_date: str,
    rate_date: str,
    rate_value: str,
    out: str,
) -> DataFrame:
    """Attach the latest rate on or before each fact's date, for the same key.

    Rates are turned into a day-by-day table between consecutive rate dates
    (its size depends on the date span and number of keys, not on the fact
    count) plus an open-ended last rate per key. Both are equi-joined on
    (key, day) and key.
    """
    w = Window.partitionBy(col(key)).orderBy(col(rate_date))
    spans = rates.select(col(key), col(rate_date), col(rate_value)).withColumn(
        "_next", F.lead(col(rate_date)).over(w)
    )
    daily = spans.filter(F.col("_next").isNotNull()).select(
        col(key).alias("_k"),
        F.explode(F.sequence(col(rate_date), F.date_sub(F.col("_next"), 1))).alias("_day"),
        col(rate_value).alias("_daily"),
    )
    tail = spans.filter(F.col("_next").isNull()).select(
        col(key).alias("_tk"), col(rate_date).alias("_from"), col(rate_value).alias("_tail")
    )
    joined = facts.join(daily, (col(key) == F.col("_k")) & (col(fact_date) == F.col("_day")), "left").join(
        tail, col(key) == F.col("_tk"), "left"
    )
    value = F.coalesce(F.col("_daily"), F.when(col(fact_date) >= F.col("_from"), F.col("_tail")))
    return joined.select(*[col(c) for c in facts.columns], value.alias(out))


def _day(time: Column) -> Column:
    """Midnight UTC before a timestamp, in microseconds."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(DAY_MICROS))


def versions_in_force(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Facts with the columns of the version in force: the last one of their key that began, ``since``, not after ``at``.

    ``versions`` holds one row per key and ``since``, and no other column that facts have. Facts
    whose key has no version by then, or with a null key or time, are left out.

    Facts and versions meet by key and day, so the facts of a hot key are spread over its days. The
    version that a day begins with is carried into it. That takes one row per key and day, however
    many facts and versions there are.
    """
    names = [c for c in versions.columns if c != key]
    version = F.struct(*[col(c) for c in (since, *[c for c in names if c != since])])
    started = versions.where(col(key).isNotNull() & col(since).isNotNull()).select(
        col(key).alias("key"), _day(col(since)).alias("day"), F.unix_micros(col(since)).alias("time"), version.alias("version")
    )
    placed = facts.where(col(key).isNotNull() & col(at).isNotNull()).select(
        col(key).alias("key"), _day(col(at)).alias("day"), F.unix_micros(col(at)).alias("time"), F.struct(*[col(c) for c in facts.columns]).alias("fact")
    )
    days = placed.select("key", "day").unionByName(started.select("key", "day", "version"), allowMissingColumns=True)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy("key", "day").agg(F.max("version").alias("version")).select("key", "day", F.last("version", True).over(earlier).alias("version"))
    begun = carried.where("version is not null").withColumn("time", F.col("day") - 1)
    events = placed.unionByName(started, True).unionByName(begun, True)
    so_far = Window.partitionBy("key", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("version", F.max("version").over(so_far)).where("fact is not null and version is not null")
    return found.select("fact.*", *[F.col("version")[c].alias(c) for c in names])
