"""The current table under re-landed rows, late changes, stopped runs and competing writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidyframe.plans.incremental import BatchLoader, mend_misspellings
from tidyframe.plans.pipeline import clean
from tidyframe.plans.transactions import transactions
from tidyframe.sinks.files import HadoopFiles
from tidyframe.sinks.folders import Conflict
from tidyframe.sources.files import TXN_SCHEMA

CHANGES = "change_id bigint, txn_id bigint, op string, changed_at timestamp, customer_id string, branch_name string, currency string, amount string, txn_date string, reason string"


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def landed(spark, *rows):
    """Made-up landed rows of (txn_id, amount, landing hour)."""
    empty = dict.fromkeys(TXN_SCHEMA.fieldNames())
    full = [empty | {"txn_id": i, "amount": a, "channel": "atm", "ingested_at": at(h), "load_batch": f"L{h:02d}"} for i, a, h in rows]
    return spark.createDataFrame(full, TXN_SCHEMA)


def changes(spark, *rows):
    """Made-up changes of (change_id, txn_id, op, hour, amount)."""
    return spark.createDataFrame([(c, t, op, at(h), None, None, None, a, None, "") for c, t, op, h, a in rows], CHANGES)


def amounts(table):
    return {r.txn_id: (r.amount, r.last_change_id) for r in table.read().collect()}


def test_batch_load_stopped_between_batches(spark, small_tables, scratch, monkeypatch):
    source = transactions(spark, small_tables)
    loader = BatchLoader(spark, scratch)
    first = loader.run(source)
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFiles, "create_text", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            loader.run(source)
    second = loader.run(source)
    labels = sorted(r[0] for r in source.select("load_batch").distinct().collect())
    assert first + second == labels[:2]
    assert loader.loaded() == labels[:2]


def test_two_loaders_never_load_a_batch_twice(spark, small_tables, scratch, monkeypatch):
    source = transactions(spark, small_tables)
    first, second = BatchLoader(spark, scratch), BatchLoader(spark, scratch)
    with monkeypatch.context() as patch:  # the second starts before the first has committed
        patch.setattr(second, "loaded", lambda: [])
        assert first.run(source)
        with pytest.raises(Conflict):
            second.run(source)
    labels = second.run(source)
    assert len(set(first.loaded())) == len(first.loaded()) == 2 and labels[0] in first.loaded()
    want = clean(source.where(F.col("load_batch").isin(first.loaded()))).standardized
    assert second.clean_table(want.schema).count() == want.count()


def test_loads_of_different_batches_may_meet(spark, small_tables, scratch, monkeypatch):
    source = transactions(spark, small_tables)
    labels = sorted(r[0] for r in source.select("load_batch").distinct().collect())[:2]
    one, other = (BatchLoader(spark, scratch) for _ in range(2))
    last = one.tables._last

    def overtaken():  # the other loader commits between reading the state and writing it
        state = last()
        if not other.loaded():
            other.run(source.where(F.col("load_batch") == labels[1]))
        return state

    monkeypatch.setattr(one.tables, "_last", overtaken)
    monkeypatch.setattr(one, "loaded", lambda: [])
    one.run(source.where(F.col("load_batch") == labels[0]))
    assert other.loaded() == labels


def test_released_records_move_in_one_commit(spark, small_tables, scratch, monkeypatch):
    source = transactions(spark, small_tables)
    loader = BatchLoader(spark, scratch)
    loader.run(source, max_batches=None)
    result = clean(source)
    before = loader.quarantine_table(result.invalid.schema).count(), loader.clean_table(result.standardized.schema).count()
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFiles, "create_text", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            loader.release(mend_misspellings, source.schema)
    assert before == (loader.quarantine_table(result.invalid.schema).count(), loader.clean_table(result.standardized.schema).count())
    released = loader.release(mend_misspellings, source.schema).count()
    rest = loader.quarantine_table(result.invalid.schema)
    assert released > 0 and rest.count() == before[0] - released
    assert rest.exceptAll(result.invalid).isEmpty()
    assert loader.clean_table(result.standardized.schema).count() == before[1] + released
    assert loader.release(mend_misspellings, source.schema).isEmpty()
    assert loader.quarantine_table(result.invalid.schema).count() == rest.count()


def test_only_well_known_misspellings_are_mended(spark):
    # Made-up amounts and dates.
    amounts = {" +7.00 ": "7.00", "$1,200.50": "1200.50", "1,20": "1,20", "12,345,678": "12345678", "$-5.00": "-5.00", "+$1": "$1", "1200,500": "1200,500", "1.5,000": "1.5,000", None: None}
    dates = {"31/12/2024": "2024-12-31", " 31/12/2024": " 31/12/2024", "31/12/2024\n": "31/12/2024\n", "1/2/2024": "1/2/2024", None: None}
    rows = [(amount, date, amounts[amount], dates[date]) for amount in amounts for date in dates]
    mended = mend_misspellings(spark.createDataFrame(rows, "amount string, txn_date string, a string, d string"))
    assert mended.where("not (amount <=> a and txn_date <=> d)").isEmpty()
