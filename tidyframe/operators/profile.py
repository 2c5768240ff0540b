"""Column profiles, value maps, re-sent records and landing lag.

Every profile is one query of plain aggregates.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.columns import col, strip_currency, trim_spaces
from tidyframe.operators.quality import distinct_records

_MICROS_PER_HOUR = 3_600_000_000


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: null_count, blank_count (strings only) and distinct_count.

    Distinct counts compare exact values (NaN is one value, 0.0 equals -0.0).
    Every column is counted by value on its own, so a task holds the distinct
    values of one column at a time, and a columnar source reads each column once.
    """

    def profile(field: T.StructField) -> DataFrame:
        values = df.select(col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("records"))
        value, records = F.col("value"), F.col("records")
        blank = trim_spaces(value) == F.lit("") if isinstance(field.dataType, T.StringType) else F.lit(False)
        return values.agg(
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum(F.when(value.isNull(), records)), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.sum(F.when(blank, records)), F.lit(0)).cast("bigint").alias("blank_count"),
            F.count(value).cast("bigint").alias("distinct_count"),
        )

    return functools.reduce(DataFrame.unionAll, map(profile, df.schema.fields))


def value_map(df: DataFrame, column: str) -> DataFrame:
    """Each distinct raw value of a currency-like column with its two standard forms.

    ``standardized`` strips then upper-cases (``usd`` -> ``""``); ``folded``
    upper-cases first (``usd`` -> ``USD``). ``records`` counts input rows.
    """
    raw = col(column)
    counted = df.groupBy(raw.alias("raw_currency")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    value = trim_spaces(F.col("raw_currency"))
    return counted.select(
        "raw_currency",
        strip_currency(value).alias("standardized"),
        strip_currency(value, fold_case_first=True).alias("folded"),
        "records",
    )


def conflicting_versions(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Keys with two or more distinct records, and which columns differ.

    One shuffle: rows are hash-partitioned by ``key``; the distinct-record
    aggregate and the per-key aggregate both reuse that partitioning.
    A column differs when its minimum and maximum differ, or when some but not
    all versions hold null (null equals null).
    """
    others = [c for c in df.columns if c != key]
    distinct = distinct_records(df.repartition(col(key)))
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min(col(time_column)).alias("first_" + time_column),
        F.max(col(time_column)).alias("last_" + time_column),
    ]
    for i, name in enumerate(others):
        c = col(name)
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.count(c).alias(f"nn{i}")]
    per_key = distinct.groupBy(col(key)).agg(*aggs).filter(F.col("versions") >= 2)
    flags = []
    for i, name in enumerate(others):
        differs = (~F.col(f"mn{i}").eqNullSafe(F.col(f"mx{i}"))) | (
            (F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("versions"))
        )
        flags.append(F.when(differs, F.lit(name)))
    return per_key.select(
        col(key),
        "versions",
        "first_" + time_column,
        "last_" + time_column,
        F.array_compact(F.array(*flags)).alias("differing_columns"),
    )


def landing_lag(
    df: DataFrame,
    key: str,
    posted: str,
    landed: str,
    batch: str,
    min_hours: float = 24.0,
) -> DataFrame:
    """Distinct (key, posted, landed, batch) rows that landed more than ``min_hours`` after posting."""
    lag = (F.unix_micros(col(landed)) - F.unix_micros(col(posted))).cast("double") / F.lit(
        float(_MICROS_PER_HOUR)
    )
    return (
        df.select(col(key), col(posted), col(landed), col(batch))
        .filter(col(posted).isNotNull())
        .filter(F.unix_micros(col(landed)) - F.unix_micros(col(posted)) > F.lit(int(min_hours * _MICROS_PER_HOUR)))
        .distinct()
        .withColumn("lag_hours", lag)
    )
