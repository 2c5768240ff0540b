"""Jobs that write: whole-job exports, reports, partitioned exports, and the
convention-driven clean-up of every raw table.

Each query runs its job under the session's checkpoint folder and returns a
DataFrame: the execution report row, or the written data read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidyframe.functions.roles import bind_roles, name_roles
from tidyframe.plans.job import REPORT_COLUMNS, REPORT_SCHEMA, JobPaths, run_job
from tidyframe.plans.pipeline import clean
from tidyframe.plans.transactions import TXN, transactions
from tidyframe.plans.workspace import job_folder
from tidyframe.sinks.files import read_data, read_single_csv, write_data
from tidyframe.sources.files import TXN_SCHEMA, read_declared, read_table, table_path

# Raw tables cleaned together by the multi-table job.
RAW_TABLES = ("bank_txn", "txn_correction", "bank_customer", "bank_account")

# Tables whose schemas are described by the role report.
ALL_TABLES = ("bank_txn", "txn_correction", "bank_customer", "bank_account", "bank_branch", "fx_rate")


def _job(spark: SparkSession, tables_dir: str, name: str, fmt: str, partition_by=None) -> DataFrame:
    root = job_folder(spark, name)
    return run_job(spark, lambda: transactions(spark, tables_dir), TXN, fmt, root, partition_by)


def etl_job_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir, "etl_job_csv", "csv").select(*REPORT_COLUMNS)


def etl_job_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir, "etl_job_parquet", "parquet").select(*REPORT_COLUMNS)


def etl_job_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir, "etl_job_avro", "avro").select(*REPORT_COLUMNS)


def etl_job_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir, "etl_job_partitioned", "parquet", "Year").select(*REPORT_COLUMNS)


def etl_job_failure_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job with an unsupported output format reports failure instead of raising."""
    return _job(spark, tables_dir, "etl_job_failure_status", "xlsx").select(
        *[f.name for f in REPORT_SCHEMA.fields]
    )


def execution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet job's report row with its rendered text."""
    return _job(spark, tables_dir, "execution_report", "parquet").drop("job_status")


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-file error report of the transaction job, read back with its schema."""
    root = job_folder(spark, "error_report")
    report = run_job(spark, lambda: transactions(spark, tables_dir), TXN, "parquet", root).first()
    if report["connection_status"] != "Success":
        raise RuntimeError(report["job_status"])
    path = JobPaths.under(root, TXN, "parquet").error_report
    schema = T.StructType(TXN_SCHEMA.fields + [T.StructField("validation_errors", T.StringType())])
    return read_single_csv(spark, path, schema)


def partitioned_export_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions written as Parquet with one folder per branch name, read back."""
    rows = clean(transactions(spark, tables_dir)).standardized
    path = posixpath.join(job_folder(spark, "partitioned_export_by_branch"), "data")
    write_data(rows, "parquet", path, partition_by="branch_name")
    return read_data(spark, "parquet", path, rows.schema).select(*rows.columns)


def landed_txn_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction files read with the declared schema (checked before reading)."""
    return read_declared(spark, table_path(tables_dir, TXN), TXN_SCHEMA)


def _clean_table(table: str):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return clean(read_table(spark, tables_dir, table)).standardized

    query.__doc__ = f"Valid distinct rows of {table}, standardised, with calendar columns."
    return query


clean_accounts = _clean_table("bank_account")
clean_customers = _clean_table("bank_customer")
clean_corrections = _clean_table("txn_correction")
clean_orders = _clean_table("orders")
clean_lineitem = _clean_table("lineitem")
clean_events = _clean_table("events")


def multi_table_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw table in one job: Parquet output and reports per table, counts per table."""
    root = job_folder(spark, "multi_table_etl")
    reports = []
    for table in RAW_TABLES:
        row = run_job(spark, lambda t=table: read_table(spark, tables_dir, t), table, "parquet", root).first()
        if row["connection_status"] != "Success":
            raise RuntimeError(f"{table}: {row['job_status']}")
        reports.append(row)
    schema = "table_name string, total_records bigint, valid_records bigint, invalid_records bigint, duplicates_removed bigint"
    data = [
        (r["table_name"], r["total_records_read"], r["valid_records"], r["invalid_records"], r["duplicates_removed"])
        for r in reports
    ]
    return spark.createDataFrame(data, schema)


def role_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles each column of each raw table receives from its name and type."""
    rows = []
    for table in ALL_TABLES:
        schema = read_table(spark, tables_dir, table).schema
        source = bind_roles(schema).calendar_source
        for field in schema.fields:
            rows.append(
                (table, field.name, field.dataType.simpleString(), name_roles(field), field.name == source)
            )
    schema = "table_name string, column_name string, column_type string, roles array<string>, calendar_source boolean"
    return spark.createDataFrame(rows, schema)
