import datetime as dt

from fixtures import frame
from tidyframe import clean
from tidyframe.functions.dates import date_from_text
from tidyframe.operators import standardize as std


def test_standardised_golden_rows(spark):
    rows = clean(frame(spark)).standardized.orderBy("txn_id").collect()
    got = [(r.txn_id, r.branch_name, r.currency, r.amount, r.txn_date, r.Year, r.Week, r.Day) for r in rows]
    assert got == [
        (1, "NORTH", "USD", "100.50", dt.date(2024, 1, 5), 2024, 1, 5),
        (1, "NORTH", "USD", "100.50", dt.date(2024, 1, 5), 2024, 1, 5),
        (2, "SOUTH", "", "20", dt.date(2021, 1, 1), 2021, 53, 1),
        (3, "EAST", "E", "-0.00", dt.date(2024, 12, 30), 2024, 1, 30),
    ]


def test_fold_case_first_keeps_lower_case_codes(spark):
    rows = clean(frame(spark), fold_case_first=True).standardized.filter("txn_id = 2").collect()
    assert rows[0].currency == "USD"


def test_date_text_rules(spark):
    # made-up date strings covering accepted and rejected shapes
    cases = {
        "2024-01-05": dt.date(2024, 1, 5),
        " 2024-01-05": dt.date(2024, 1, 5),
        "\t2024-01-05\n": dt.date(2024, 1, 5),
        "2024-01-05T10:11:12": dt.date(2024, 1, 5),
        "2024": dt.date(2024, 1, 1),
        "2024-3": dt.date(2024, 3, 1),
        "2024-3-7 x": dt.date(2024, 3, 7),
        "05/01/2024": None,
        "2024-02-30": None,
        "2023-13-01": None,
        "junk": None,
        "": None,
        "+2024-01-05": None,
        "12024-01-05": None,
        "2024-01x": None,
        "0000-00-00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", date_from_text(df.s).alias("d")).collect()}
    assert got == cases


def test_numbers_become_spark_text(spark):
    df = spark.createDataFrame(
        [(0.25,), (0.0,), (-0.5,), (1e-4,), (12345678.9,), (float("nan"),)], "fee_amount double"
    )
    got = [r.fee_amount for r in std.standardize_currency(df).collect()]
    assert got == ["0.25", "0.0", "-0.5", "1.0E-4", "1.23456789E7", "NN"]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\tb",), ("c ",), (None,)], "name string")
    got = [r.name for r in std.trim_strings(df).collect()]
    assert got == ["a", "\tb", "c ", None]


def test_calendar_overwrites_existing_month_in_place(spark):
    df = spark.createDataFrame([("2024-05-17", 99)], "ship_date string, month int")
    out = std.calendar_columns(df)
    assert out.columns == ["ship_date", "Month", "Year", "Quarter", "Week", "Day"]
    assert out.first().Month == 5


def test_timestamp_dates_are_cut_in_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 23, 30),)], "posted_at timestamp")
    assert std.convert_dates(df).first().posted_at == dt.date(2024, 1, 5)
