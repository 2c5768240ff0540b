"""File sources: Parquet tables in a folder, and the declared transaction schema.

A tables folder holds one Parquet dataset per table, named ``{table}.parquet``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The declared schema of landed transaction records, in column order.
TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("fee_amount", T.DoubleType()),
        T.StructField("txn_date", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("load_batch", T.StringType()),
    ]
)

TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A stored dataset does not fit the declared schema."""


def table_path(tables_dir: str, table: str) -> str:
    return posixpath.join(tables_dir, f"{table}.parquet")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one Parquet table whole, with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, table))


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the first declared column that is missing or mistyped."""
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name!r} is missing; declared {field.dataType.simpleString()}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, declared: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Read a Parquet dataset with a declared schema, failing fast on a misfit.

    The stored schema comes from file footers only (no rows are read) and is
    checked before the scan; extra stored columns are pruned from the scan.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared)
    return stored.select(*[f"`{f.name}`" for f in declared.fields])
