"""Month-end reports that are run month by month, again, and after a stop. All rows are made up."""

import datetime as dt

import pytest

from test_current import CHANGES
from tidyframe.plans.snapshots import MonthEnds
from tidyframe.sources.files import TXN_SCHEMA


def on(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture()
def arrivals(spark):
    """Transaction 4 is changed before it lands; 2 is deleted, lands again and stays deleted; March has changes only."""
    empty = dict.fromkeys(TXN_SCHEMA.fieldNames())
    landed = [(1, on(1, 1)), (2, on(1, 31, 23)), (2, on(2, 5)), (3, on(2, 1)), (4, on(5, 1)), (1, on(5, 2))]
    rows = [empty | {"txn_id": number, "amount": "1", "ingested_at": time, "load_batch": "L"} for number, time in landed]
    feed = [(1, 4, "U", on(1, 3), "40"), (2, 2, "D", on(2, 1), None), (3, 3, "U", on(3, 9), "30"), (4, 9, "I", on(3, 9), "9"), (5, 9, "D", on(5, 9), None)]
    changes = [(number, txn, op, time, None, None, None, amount, None, "") for number, txn, op, time, amount in feed]
    return spark.createDataFrame(rows, TXN_SCHEMA), spark.createDataFrame(changes, CHANGES)


def test_nothing_arrived(spark, scratch, arrivals):
    months = MonthEnds(spark, scratch)
    assert months.run(*(rows.limit(0) for rows in arrivals)) == []


def test_a_month_writes_its_own_rows_only(spark, scratch, arrivals):
    months = MonthEnds(spark, scratch)
    months.run(*arrivals)
    layers = {row.key_version: row["count"] for row in months.table.rows.layers().groupBy("key_version").count().collect()}
    assert layers == {1: 3, 2: 2, 3: 2, 4: 3}
    state = sorted(map(tuple, months.table.read().collect()), key=repr)
    months.table.upsert(arrivals[0])
    assert sorted(map(tuple, months.table.read().collect()), key=repr) == state
