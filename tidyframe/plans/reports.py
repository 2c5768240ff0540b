"""Reports that chain several jobs: corrections, clean-up, currency conversion and totals."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.roles import RoleOverrides
from tidyframe.plans.current import KEY, LAST_CHANGE, UPDATE_COLUMNS, CurrentTransactions
from tidyframe.plans.job import run_job
from tidyframe.plans.related import CUSTOMER_KEY, fx_rate_latest, in_usd
from tidyframe.plans.transactions import TXN, transactions
from tidyframe.plans.workspace import job_folder
from tidyframe.sources.files import read_table

# Transactions that a correction adds hold these columns only, so no other has to be filled.
FILLED = (KEY, CUSTOMER_KEY, *UPDATE_COLUMNS)


def branch_regions(branches: DataFrame) -> DataFrame:
    """The region of every upper-cased branch name; of several branches, that with the smallest id decides."""
    return branches.groupBy(F.upper("branch_name").alias("branch_name")).agg(F.min_by("region_name", "branch_id").alias("region_name"))


def corrected_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per region, in US dollars, of the transactions with all corrections applied.

    The job exports the standardised transactions with their dollar amounts, and writes the error and
    execution reports; the totals come from the export.
    """
    root = job_folder(spark, "corrected_monthly_report", fresh=True)
    table = CurrentTransactions(spark, posixpath.join(root, "current"))
    table.advance(transactions(spark, tables_dir), read_table(spark, tables_dir, "txn_correction"))
    rates = fx_rate_latest(spark, tables_dir)
    report = run_job(
        spark,
        table.read().drop(LAST_CHANGE),
        TXN,
        "parquet",
        root,
        overrides=RoleOverrides(required=FILLED),
        fold_case_first=True,
        enrich=lambda rows: in_usd(rows, rates),
    ).first()
    if report["connection_status"] != "Success":
        raise RuntimeError(report["job_status"])
    regions = branch_regions(read_table(spark, tables_dir, "bank_branch"))
    rows = spark.read.parquet(report["output_folder"]).join(regions, "branch_name", "left")
    return rows.groupBy("Year", "Month", "region_name").agg(
        F.count("*").alias("txn_count"),
        F.count_if(F.col("usd_per_unit").isNull()).alias("unconverted"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("amount_usd"),
    )
