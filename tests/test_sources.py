import os

import pytest
from pyspark.sql import functions as F
from tidyframe.sources.files import TXN_SCHEMA, SchemaMismatch, read_declared, table_path


def test_declared_read_equals_table(spark, small_tables):
    path = table_path(small_tables, "bank_txn")
    got = read_declared(spark, path)
    want = spark.read.parquet(path)
    assert got.schema == TXN_SCHEMA
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_declared_read_names_bad_column(spark, small_tables, scratch):
    path = os.path.join(scratch, "bad")
    spark.read.parquet(table_path(small_tables, "bank_txn")).withColumn(
        "amount", F.lit(1.5)
    ).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="amount"):
        read_declared(spark, path)
    missing = os.path.join(scratch, "missing")
    spark.read.parquet(table_path(small_tables, "bank_txn")).drop("load_batch").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="load_batch"):
        read_declared(spark, missing)
