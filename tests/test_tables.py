"""Queries over the supplied tables: reference SQL agreement and laws."""

import os

import duckdb
import pytest

from tidyframe.plans import exports, incremental, related, transactions
from tidyframe.plans.sql import load


@pytest.fixture(scope="module")
def mid_tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bank_txn AS SELECT * FROM read_parquet('{tables}/bank_txn.parquet')")
    want = con.execute(load("validation_summary")).fetchone()
    got = tuple(transactions.validation_summary(spark, tables).first())
    assert got == want


def test_laws_on_odd_rows(spark, data_root):
    tables = os.path.join(data_root, "odd")
    s = transactions.validation_summary(spark, tables).first()
    assert s.total_records == s.valid_records + s.invalid_records + s.duplicates_removed
    assert transactions.clean_transactions(spark, tables).count() == s.valid_records
    by_batch = transactions.quality_by_batch(spark, tables).groupBy().sum().first()
    assert tuple(by_batch) == (s.total_records, s.valid_records, s.invalid_records, s.duplicates_removed)
    combos = transactions.error_combination_counts(spark, tables).groupBy().sum("records").first()[0]
    assert combos == s.invalid_records
    dedupe = transactions.dedupe_exact(spark, tables).groupBy().sum("copies").first()[0]
    assert dedupe == s.total_records


def test_clean_rows_have_no_nulls(spark, small_tables):
    rows = transactions.clean_transactions(spark, small_tables)
    nulls = rows.select([rows[c].isNull().cast("int").alias(c) for c in rows.columns]).groupBy().sum().first()
    assert sum(nulls) == 0


def test_incremental_load_equals_clean_transactions(spark, small_tables):
    got = incremental.incremental_batch_load(spark, small_tables)
    want = transactions.clean_transactions(spark, small_tables)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fx_latest_one_row_per_key(spark, small_tables):
    out = related.fx_rate_latest(spark, small_tables)
    assert out.count() == out.select("rate_date", "currency").distinct().count()


def test_role_binding_calendar_sources(spark, small_tables):
    rows = exports.role_binding(spark, small_tables).filter("calendar_source").collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        ("bank_txn", "txn_date"),
        ("txn_correction", "txn_date"),
        ("bank_customer", "birth_date"),
        ("bank_account", "opened_date"),
        ("bank_branch", "opened_date"),
        ("fx_rate", "rate_date"),
    }


def test_incremental_load_ignores_an_interrupted_run(spark, small_tables, scratch):
    source = transactions.transactions(spark, small_tables)
    loader = incremental.BatchLoader(spark, scratch)
    first = loader.run(source, max_batches=2)
    assert len(first) == 2
    # an interrupted run: rows written to a run folder that was never committed
    want = transactions.clean_transactions(spark, small_tables)
    want.limit(50).write.parquet(os.path.join(loader.clean_path, "run=interrupted"))
    assert len(loader.run(source)) == 1
    assert loader.run(source, max_batches=None)
    assert loader.run(source) == []
    got = loader.clean_table(want.schema)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    invalid = transactions.invalid_rows(spark, small_tables)
    quarantined = loader.quarantine_table(invalid.schema)
    assert quarantined.exceptAll(invalid).count() == 0 and invalid.exceptAll(quarantined).count() == 0


def test_customer_current_takes_latest_and_drops_deleted(spark, small_tables):
    rows = related.customers(spark, small_tables).collect()
    latest = {}
    for r in rows:
        if r.customer_id not in latest or r.updated_at > latest[r.customer_id]:
            latest[r.customer_id] = r.updated_at
    top = {}
    for r in rows:
        if r.updated_at == latest[r.customer_id]:
            top.setdefault(r.customer_id, []).append(r)
    want = {k for k, v in top.items() if not any(r.is_deleted for r in v)}
    got = related.customer_current(spark, small_tables).collect()
    assert {r.customer_id for r in got} == want
    for r in got:
        assert r.updated_at == latest[r.customer_id]
        assert any(r.full_name == t.full_name and r.email == t.email for t in top[r.customer_id])


def _empty_as_null(df):
    from pyspark.sql import functions as F

    return df.select(
        [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def test_error_report_file_holds_invalid_rows(spark, mid_tables):
    got = _empty_as_null(exports.error_report(spark, mid_tables))
    want = _empty_as_null(transactions.invalid_rows(spark, mid_tables))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("query,fmt", [("etl_job_csv", "csv"), ("etl_job_avro", "avro"), ("etl_job_partitioned", "parquet")])
def test_job_exports_hold_clean_rows(spark, small_tables, query, fmt):
    from tidyframe.sinks.files import read_data

    report = getattr(exports, query)(spark, small_tables).first()
    want = transactions.clean_transactions(spark, small_tables)
    got = read_data(spark, fmt, report.output_folder, want.schema).select(*want.columns)
    if fmt == "csv":
        # CSV cannot tell an empty string from null
        want, got = _empty_as_null(want), _empty_as_null(got)
    assert (report.connection_status, report.valid_records) == ("Success", want.count())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    if query == "etl_job_partitioned":
        years = {r.Year for r in want.select("Year").distinct().collect()}
        folders = {p for p in os.listdir(report.output_folder.replace("file:", "")) if p.startswith("Year=")}
        assert folders == {f"Year={y}" for y in years}


def test_multi_table_counts(spark, small_tables):
    got = {r.table_name: r for r in exports.multi_table_etl(spark, small_tables).collect()}
    assert set(got) == set(exports.RAW_TABLES)
    cleaners = {
        "bank_txn": transactions.clean_transactions,
        "txn_correction": exports.clean_corrections,
        "bank_customer": exports.clean_customers,
        "bank_account": exports.clean_accounts,
    }
    for table, r in got.items():
        assert r.total_records == r.valid_records + r.invalid_records + r.duplicates_removed
        assert r.valid_records == cleaners[table](spark, small_tables).count()


def test_results_do_not_depend_on_session_time_zone(spark, small_tables):
    utc = transactions.clean_transactions(spark, small_tables).collect()
    late_utc = transactions.late_rows_report(spark, small_tables).count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = transactions.clean_transactions(spark, small_tables).collect()
        late_other = transactions.late_rows_report(spark, small_tables).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    def rows(result):
        return sorted((tuple("NaN" if v != v else v for v in r) for r in result), key=repr)

    assert rows(utc) == rows(other)
    assert late_utc == late_other
