"""Unusual schemas: over-matching names, numeric amounts, overlapping roles, nested types."""

import datetime as dt
import os
from decimal import Decimal

from tidyframe import RoleOverrides, bind_roles, clean


def test_substring_roles_over_match_and_can_be_overridden(spark):
    df = spark.createDataFrame([("x", "")], "updated_by string, custody string")
    binding = bind_roles(df.schema)
    assert binding.date == ("updated_by",) and binding.customer == ("custody",)
    # "x" is not a date and "" is a blank customer under the name convention
    assert clean(df).summary.first().invalid_records == 1
    fixed = RoleOverrides(date=[], customer=[])
    assert clean(df, overrides=fixed).summary.first().valid_records == 1


def test_numbers_become_text_and_branch_ids_become_strings(spark):
    df = spark.createDataFrame(
        [(Decimal("12.50"), 12345678.9, 7)], "amount decimal(10,2), fee_amount double, branch_id int"
    )
    row = clean(df).standardized.first()
    assert (row.amount, row.fee_amount, row.branch_id) == ("12.50", "1.23456789E7", "7")
    kept = clean(df, keep_numeric=True).standardized.first()
    assert kept.amount == Decimal("12.50")


def test_first_date_name_feeds_calendar_and_replaces_month(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 3, 4, 5, 6), "2024-07-01", "2025-01-02", 99)],
        "created_at timestamp, ship_date string, due_date string, month int",
    )
    out = clean(df).standardized
    row = out.first()
    assert out.columns[:4] == ["created_at", "ship_date", "due_date", "Month"]
    assert (row.Year, row.Month, row.Day) == (2024, 7, 1)
    assert row.created_at == dt.date(2020, 3, 4)


def test_timestamp_with_amount_in_name_is_converted_not_stripped(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 10, 11, 12),)], "amount_date timestamp")
    assert clean(df).standardized.first().amount_date == dt.date(2024, 1, 5)


def test_timestamps_without_zone_are_temporal(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 23, 30),)], "ts timestamp_ntz")
    assert bind_roles(df.schema).temporal == ("ts",)
    assert clean(df).standardized.first().ts == dt.date(2024, 1, 5)


def test_csv_partition_column_is_ignored_with_a_warning(spark, scratch):
    import pytest

    from tidyframe.sinks.files import write_data

    df = spark.createDataFrame([(1, "a")], "id bigint, g string")
    with pytest.warns(UserWarning, match="not partitioned"):
        write_data(df, "csv", os.path.join(scratch, "csv"), partition_by="g")


def test_columns_named_like_the_results_are_accepted(spark):
    from tidyframe.operators import quality

    rows = spark.createDataFrame([(1, 7, "mine", "C1"), (2, 8, "mine", None)], "id int, copies int, validation_errors string, customer_id string")
    assert [tuple(r) for r in quality.valid_rows(rows).collect()] == [(1, 7, "mine", "C1")]
    assert [(r.id, r.copies, r.validation_errors) for r in quality.invalid_rows(rows).collect()] == [(2, 8, "Null values; Missing customer id")]
