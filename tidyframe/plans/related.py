"""Queries joining transactions to the customer, account, branch and rate tables,
and the version history of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.columns import col
from tidyframe.operators import history, joins
from tidyframe.plans.transactions import clean_transactions, transactions
from tidyframe.plans.workspace import checkpoint_root
from tidyframe.sources.files import read_table

CUSTOMER_KEY = "customer_id"


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_customer")


def customer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each customer, without deleted customers."""
    return history.current_versions(customers(spark, tables_dir), CUSTOMER_KEY, "updated_at", "is_deleted")


def customer_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct customer version with valid_from, valid_to and is_current."""
    return history.validity_intervals(customers(spark, tables_dir), CUSTOMER_KEY, "updated_at", "is_deleted")


def fx_rate_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rate date and currency, the most recently published rate."""
    rates = read_table(spark, tables_dir, "fx_rate")
    return history.latest_per_key(rates, ["rate_date", "currency"], ["published_at"]).select(
        "rate_date", "currency", "usd_per_unit", "published_at"
    )


def amounts_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions with the latest rate on or before the booking date, and the USD amount."""
    return in_usd(clean_transactions(spark, tables_dir), fx_rate_latest(spark, tables_dir))


def in_usd(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Standardised transactions with ``usd_per_unit`` and ``amount_usd``; both null without a rate by then."""
    out = joins.asof_rates(rows, rates, "currency", "txn_date", "rate_date", "usd_per_unit", "usd_per_unit")
    return out.withColumn("amount_usd", F.col("amount").try_cast("double") * F.col("usd_per_unit"))


def txn_customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions with the current customer's segment and KYC status."""
    checkpoint_root(spark)
    rows = clean_transactions(spark, tables_dir)
    current = joins.settled(customer_current(spark, tables_dir).select(CUSTOMER_KEY, "segment", "kyc_status"))
    return joins.left_lookup(rows, current, CUSTOMER_KEY, columns=("segment", "kyc_status"))


def orphan_account_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids used by transactions but missing from the account table."""
    accounts = read_table(spark, tables_dir, "bank_account")
    return joins.orphan_keys(
        transactions(spark, tables_dir),
        accounts,
        "account_id",
        [
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.min("ingested_at").alias("first_ingested_at"),
        ],
    )


def orphan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes in the correction feed naming a transaction that never landed."""
    changes = read_table(spark, tables_dir, "txn_correction").filter(F.col("op").isin("U", "D"))
    picked = changes.select("change_id", "txn_id", "op", "changed_at")
    return joins.rows_without_match(picked, transactions(spark, tables_dir), "txn_id").select(
        "change_id", "txn_id", "op", "changed_at"
    )


def unknown_branch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised branch names of clean transactions that match no branch."""
    per_branch = clean_transactions(spark, tables_dir).groupBy("branch_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )
    branches = read_table(spark, tables_dir, "bank_branch").select(F.upper(col("branch_name")).alias("branch_name"))
    return per_branch.join(branches, on="branch_name", how="left_anti")


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cannot apply: updates or deletes naming a transaction absent at that moment.

    The current table is the latest landed version of each transaction; the
    reason says whether the transaction never landed or was deleted by an
    earlier change.
    """
    from tidyframe.plans.transactions import transactions as landed

    current = history.latest_per_key(landed(spark, tables_dir), ["txn_id"], ["ingested_at", "load_batch"])
    changes = read_table(spark, tables_dir, "txn_correction")
    out = history.ignored_changes(current, changes, "txn_id", "change_id", "changed_at", "op")
    return out.select("change_id", "txn_id", "op", "changed_at", "reason_ignored")


def orphan_customer_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes of clean transactions that no version of the customer master holds."""
    rows = clean_transactions(spark, tables_dir)
    return joins.orphan_keys(
        rows,
        customers(spark, tables_dir),
        CUSTOMER_KEY,
        [
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
        ],
    )


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined transactions that pass the rules once the correction feed is applied.

    The latest landed version of each transaction is corrected by the feed;
    transactions whose latest version is in quarantine and was touched by a
    change are validated again, and those now valid are returned standardised (with
    the change that released them), ready to be loaded.
    """
    from tidyframe.plans.pipeline import clean
    from tidyframe.plans.transactions import transactions as landed

    latest = history.latest_per_key(landed(spark, tables_dir), ["txn_id"], ["ingested_at", "load_batch"])
    changes = read_table(spark, tables_dir, "txn_correction")
    corrected = history.apply_change_feed(
        latest, changes, "txn_id", "change_id", "changed_at", "op",
        ("branch_name", "currency", "amount", "txn_date"),
        ("customer_id", "branch_name", "currency", "amount", "txn_date"),
    ).filter(F.col("last_change_id").isNotNull())
    quarantined = clean(latest).invalid.select("txn_id")
    candidates = corrected.join(quarantined, on="txn_id", how="left_semi")
    released = clean(candidates.drop("last_change_id")).standardized
    return released.join(candidates.select("txn_id", "last_change_id"), on="txn_id", how="left")
