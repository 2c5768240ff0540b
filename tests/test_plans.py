"""Physical plan shape: one scan, one shuffle, filters before the shuffle, no Python."""

import re

from tidyframe.plans import transactions
from tidyframe.operators import profile


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_transactions_is_one_scan_one_shuffle_no_python(spark, small_tables):
    plan = _plan(transactions.clean_transactions(spark, small_tables))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_rule_filter_runs_before_the_shuffle(spark, small_tables):
    plan = transactions.rule_invalid_dates(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    filters = [i for i, line in enumerate(lines) if "Filter" in line]
    assert any(i > exchange for i in filters)


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(transactions.late_rows_report(spark, small_tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"txn_id", "posted_at", "ingested_at", "load_batch"}


def test_resends_use_one_exchange(spark, small_tables):
    df = profile.conflicting_versions(transactions.transactions(spark, small_tables), "txn_id", "ingested_at")
    assert len(re.findall(r"Exchange hashpartitioning", _plan(df))) == 1
