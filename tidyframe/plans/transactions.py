"""Queries over the landed transaction table (``bank_txn``).

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame over the whole table. Record-level rules, role
binding and standardisation come from the generic operators; this module only
names the transaction table's columns where a query needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.columns import exact_amount, trim_spaces
from tidyframe.functions.roles import RoleOverrides
from tidyframe.operators import profile, quality
from tidyframe.operators import standardize as std
from tidyframe.operators.rules import any_rule, rules_for
from tidyframe.plans.pipeline import clean
from tidyframe.sources.files import read_table

TXN = "bank_txn"

# Columns that must be present when only some columns are required.
REQUIRED_CORE = ("txn_id", "account_id", "customer_id", "amount", "txn_date")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed transaction table, whole, with its stored schema."""
    return read_table(spark, tables_dir, TXN)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct records, standardised, with calendar columns."""
    return clean(transactions(spark, tables_dir)).standardized


def clean_case_folded_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`clean_transactions`, upper-casing currency text before stripping it."""
    return clean(transactions(spark, tables_dir), fold_case_first=True).standardized


def clean_with_required_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`clean_transactions`, but only the core columns must be present."""
    overrides = RoleOverrides(required=REQUIRED_CORE)
    return clean(transactions(spark, tables_dir), overrides=overrides).standardized


def dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with their copy counts."""
    return quality.dedupe_with_copies(transactions(spark, tables_dir))


def _rule(kind: str):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return quality.rule_violations(transactions(spark, tables_dir), kind)

    query.__name__ = f"rule_{kind}"
    query.__doc__ = f"Distinct transaction records breaking the {kind.replace('_', ' ')} rule."
    return query


rule_nulls = _rule("nulls")
rule_invalid_dates = _rule("invalid_dates")
rule_negative_numeric = _rule("negative_numeric")
rule_numeric_format = _rule("numeric_format")
rule_negative_string = _rule("negative_string")
rule_missing_customer = _rule("missing_customer")


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records breaking any rule, labelled with the reasons."""
    return clean(transactions(spark, tables_dir)).invalid


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records breaking no rule, unchanged."""
    return clean(transactions(spark, tables_dir)).valid


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, valid, invalid and removed as duplicates."""
    return quality.validity_counts(transactions(spark, tables_dir))


def any_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any distinct record fails a rule (false for an empty table)."""
    rows = transactions(spark, tables_dir)
    return rows.where(any_rule(rules_for(rows.schema))).limit(1).agg((F.count(F.lit(1)) > 0).alias("has_errors"))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records breaking each rule kind."""
    return quality.rule_hit_counts(transactions(spark, tables_dir))


def error_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records per exact combination of failure reasons."""
    return quality.error_combination_counts(clean(transactions(spark, tables_dir)).invalid)


def preview_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quarantined records with their reasons (a preview; which five is open)."""
    return quality.preview(clean(transactions(spark, tables_dir)).invalid, 5)


def stratified_error_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three quarantined records for each combination of failure reasons."""
    invalid = clean(transactions(spark, tables_dir)).invalid
    keys = [c for c in invalid.columns if c != quality.ERRORS]
    return quality.sample_per_group(invalid, [quality.ERRORS], 3, keys)


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with outer spaces removed from its text columns."""
    return std.trim_strings(transactions(spark, tables_dir))


def upper_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its branch name upper-cased."""
    return std.upper_branch(transactions(spark, tables_dir))


def standardize_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with currency, amount and fee reduced to ``A-Z0-9.-`` text."""
    return std.standardize_currency(transactions(spark, tables_dir))


def convert_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its booking date text and timestamps as dates."""
    return std.convert_dates(transactions(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with Year, Month, Quarter, ISO Week and Day of its booking date."""
    return std.calendar_columns(transactions(spark, tables_dir))


def quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counts per landing batch (exact copies always share a batch)."""
    return quality.validity_counts(transactions(spark, tables_dir), F.col("load_batch"), "load_batch")


def quality_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counts per branch, spellings unified by trimming spaces and upper-casing."""
    return quality.validity_counts(transactions(spark, tables_dir), F.upper(trim_spaces(F.col("branch_name"))), "branch")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blank strings and distinct values per column, copies included."""
    return profile.column_profile(transactions(spark, tables_dir))


def currency_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw currency spelling, its standard and case-folded forms and frequency."""
    return profile.value_map(transactions(spark, tables_dir), "currency")


def conflicting_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids that landed more than once with differing content."""
    return profile.conflicting_versions(transactions(spark, tables_dir), "txn_id", "ingested_at")


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed more than 24 hours after posting."""
    return profile.landing_lag(
        transactions(spark, tables_dir), "txn_id", "posted_at", "ingested_at", "load_batch", 24.0
    )


def post_standardise_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows that became identical only through standardisation."""
    rows = clean_transactions(spark, tables_dir)
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
        .filter(F.col("records") >= 2)
    )


def daily_branch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking day, branch and currency: rows, exact amount total, distinct customers."""
    rows = clean_transactions(spark, tables_dir)
    return rows.groupBy("txn_date", "branch_name", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum(exact_amount(F.col("amount"))).cast("decimal(38,2)").alias("amount_total"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def monthly_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month and currency: rows, exact amount total and largest amount."""
    rows = clean_transactions(spark, tables_dir)
    amount = exact_amount(F.col("amount"))
    return rows.groupBy("Year", "Quarter", "Month", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum(amount).cast("decimal(38,2)").alias("amount_total"),
        F.max(amount).cast("decimal(38,2)").alias("max_amount"),
    )


def customer_txn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: clean rows, distinct transactions, first and last booking date."""
    rows = clean_transactions(spark, tables_dir)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.count_distinct("txn_id").cast("bigint").alias("distinct_txns"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
    )
