"""Which columns refer to which others, found from their values alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.columns import col, trim_spaces

#: A column refers to another if at least this percentage of its filled rows hold a value of the other.
LEAST_PERCENT = 85


def column_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns of different tables where the first refers to the second.

    Text columns are compared with text columns, without outer spaces and in upper case, and whole
    numbers with whole numbers. Nulls and empty texts don't count.

    Every value is counted once per column before it is compared, as two hashes (equal for different
    values with a chance of 2**-128), so long texts and frequent values don't weigh on the shuffle.
    What meets at one value is at most one row per column, whatever the size of the tables.
    """
    names, parts = [], []
    for table, rows in tables.items():
        values = []
        for field in rows.schema.fields:
            is_text = isinstance(field.dataType, T.StringType)
            if is_text or isinstance(field.dataType, (T.IntegerType, T.LongType)):
                text = F.upper(trim_spaces(col(field.name)))
                value = F.when(text != "", text) if is_text else col(field.name).cast("long")
                hashes = [F.xxhash64(F.lit(seed), value).alias(name) for seed, name in ((0, "hash"), (1, "hash2"))]
                values.append(F.when(value.isNotNull(), F.struct(F.lit(len(names)).alias("column"), F.lit(is_text).alias("is_text"), *hashes)))
                names.append((table, field.name))
        if values:
            parts.append(rows.select(F.explode(F.array_compact(F.array(*values))).alias("value")).select("value.*"))
    if not parts:
        raise ValueError("no table has a text or whole-number column")
    filled = parts[0]
    for part in parts[1:]:
        filled = filled.unionAll(part)

    spark = filled.sparkSession
    counts = filled.groupBy("column", "is_text", "hash", "hash2").agg(F.count("*").alias("rows"))
    totals = counts.groupBy("column").agg(F.sum("rows").alias("filled_rows"), (F.max("rows") == 1).alias("is_unique"))
    columns = spark.createDataFrame([(number, *name) for number, name in enumerate(names)], "column int, table string, name string")
    known = columns.join(totals, "column")

    held = counts.groupBy("is_text", "hash", "hash2").agg(F.collect_list(F.struct("column", "rows")).alias("held")).where(F.size("held") > 1)
    pairs = held.select(F.explode("held").alias("source"), "held").select("source.*", F.explode("held.column").alias("target")).where("column != target")
    matched = pairs.groupBy("column", "target").agg(F.sum("rows").alias("matched_rows"))
    source = known.select("column", F.col("table").alias("from_table"), F.col("name").alias("from_column"), "filled_rows")
    target = known.select(F.col("column").alias("target"), F.col("table").alias("to_table"), F.col("name").alias("to_column"), F.col("is_unique").alias("to_unique"))
    return (
        matched.join(source, "column")
        .join(target, "target")
        .where((F.col("from_table") != F.col("to_table")) & (100 * F.col("matched_rows") >= LEAST_PERCENT * F.col("filled_rows")))
        .select("from_table", "from_column", "to_table", "to_column", "filled_rows", "matched_rows", "to_unique")
    )
