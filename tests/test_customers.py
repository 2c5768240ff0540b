"""Customer jobs: versions in force, one record per person, and erasure."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidyframe.operators.joins import versions_in_force
from tidyframe.sources.files import read_table


def at(day, hour=0, micro=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour, microseconds=micro)


def test_versions_in_force_equal_a_search(spark):
    versions = [("a", at(0, 5), 1), ("a", at(0, 7), 2), ("a", at(40), 3), ("b", at(3), 4), (None, at(0), 5), ("c", None, 6), ("d", at(9, 1), 7)]
    times = [at(0, 4), at(0, 5), at(0, 5, 1), at(0, 23), at(1), at(39, 23), at(40), at(40, 0, 1), at(200), None]
    facts = [(key, time, number) for key in ("a", "b", "c", "d", None) for number, time in enumerate(times)]
    found = versions_in_force(
        spark.createDataFrame(facts + facts[:3], "key string, time timestamp, day int"),
        spark.createDataFrame(versions, "key string, since timestamp, value int"),
        "key",
        "time",
        "since",
    )
    expected = []
    for key, time, number in facts + facts[:3]:
        begun = [(since, value) for k, since, value in versions if key and time and k == key and since and since <= time]
        expected += [(key, time, number, *max(begun))] if begun else []
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rows_of_a_hot_customer_are_spread(spark):
    facts = spark.range(6000).select(F.lit("hot").alias("key"), F.timestamp_seconds(F.col("id") * 7200).alias("time"))
    versions = spark.range(40).select(F.lit("hot").alias("key"), F.timestamp_seconds(F.col("id") * 86400 * 3).alias("since"), F.col("id").alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = versions_in_force(facts, versions, "key", "time", "since").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(row["count"] for row in tasks) < 1500


@pytest.fixture()
def personal_tables(spark):
    """Made-up customers: c1 deleted under another spelling, c2 brought back, c3 known only by its account."""
    people = [("c1", at(1), False), (" C1", at(2), True), ("C1 ", at(2), False), ("c2", at(1), True), ("c2", at(2), False), ("c4", at(1), False), (" ", at(1), True)]
    accounts = [(10, "C1"), (20, "c2"), (30, "c4"), (40, " ")]
    landed = [(1, 20, "c1 "), (1, 20, "c2"), (2, 10, "c2"), (3, 20, "c2"), (3, 20, "c2"), (4, None, None), (5, 30, "c4"), (6, 40, " ")]
    changes = [(100, 1, None), (101, 5, "C1"), (102, 3, None), (103, 9, "c1")]
    return {
        "bank_customer": spark.createDataFrame(people, "customer_id string, updated_at timestamp, is_deleted boolean"),
        "bank_account": spark.createDataFrame(accounts, "account_id long, customer_id string"),
        "bank_txn": spark.createDataFrame(landed, "txn_id long, account_id long, customer_id string"),
        "txn_correction": spark.createDataFrame(changes, "change_id long, txn_id long, customer_id string"),
    }
