"""Checks across the raw tables: declared rules, and references that no source database declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyframe.operators.declared import Agreement, Condition, Reference, Unique, check_declared_rules
from tidyframe.operators.links import column_links
from tidyframe.plans.workspace import job_folder
from tidyframe.sources.files import read_table

RAW_TABLES = ("bank_txn", "txn_correction", "bank_customer", "bank_account", "bank_branch", "fx_rate")

BANK_RULES = (
    Condition(1, "bank_txn", "channel IN ('branch', 'atm', 'online', 'mobile', 'wire')"),
    Reference(2, "bank_txn", ("account_id",), "bank_account", ("account_id",)),
    Agreement(3, "bank_txn", "account_id", "customer_id", "bank_account", "account_id", "customer_id"),
    Condition(4, "bank_customer", r"birth_date RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"),
    Reference(5, "bank_account", ("customer_id",), "bank_customer", ("customer_id",)),
    Unique(6, "fx_rate", ("rate_date", "currency")),
)


def declared_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the raw tables against the bank's declared rules, and set failing records apart."""
    names = ("bank_txn", "bank_customer", "bank_account", "fx_rate")
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    return check_declared_rules(tables, BANK_RULES, job_folder(spark, "declared_rule_check", fresh=True))


def table_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the raw tables that refer to columns of other tables, judged by their values."""
    return column_links({name: read_table(spark, tables_dir, name) for name in RAW_TABLES})
