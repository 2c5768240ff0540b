"""Rules that a user declares, where column names can't express them.

A rule either tests each record by itself, or names values that break it: references to rows that
do not exist, values that disagree with another table, or keys that occur twice. Such values are few
in sound data. They are worked out from distinct keys and written first, so that Spark joins them to
the records by broadcast, or splits the records of a hot key over several tasks if they are many.

A record with a null in a column that a rule names passes the rule. Values are compared exactly.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.functions.columns import col
from tidyframe.operators.quality import count_distinct_records, distinct_records
from tidyframe.sources.files import table_path

BROKEN = "broken_rules"
REPORT = "rule_no int, table_name string, records_checked bigint, records_failed bigint"


def _filled(rows: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of some columns, without those that hold a null, under other names if given."""
    picked = [col(c).alias(name) for c, name in zip(columns, names or columns, strict=True)]
    return rows.select(*picked).dropna().distinct()


@dataclass(frozen=True)
class Condition:
    """Every record of ``table`` must meet ``condition``, a SQL expression; null counts as met."""

    rule_no: int
    table: str
    condition: str


@dataclass(frozen=True)
class Reference:
    """The values of ``columns`` must occur together in ``other_columns`` of another table."""

    rule_no: int
    table: str
    columns: tuple[str, ...]
    other_table: str
    other_columns: tuple[str, ...]

    def broken(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        known = _filled(tables[self.other_table], self.other_columns, self.columns)
        return _filled(tables[self.table], self.columns).join(known, list(self.columns), "left_anti")


@dataclass(frozen=True)
class Agreement:
    """``column`` must equal ``other_column`` in the row of another table whose ``other_key`` equals ``key``.

    Records without such a row pass. If several rows have the key, one that agrees suffices.
    """

    rule_no: int
    table: str
    key: str
    column: str
    other_table: str
    other_key: str
    other_column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.column)

    def broken(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        known = _filled(tables[self.other_table], (self.other_key, self.other_column), self.columns)
        claimed = _filled(tables[self.table], self.columns).join(known.select(col(self.key)), self.key, "left_semi")
        return claimed.join(known, list(self.columns), "left_anti")


@dataclass(frozen=True)
class Unique:
    """No two distinct records may share their values of ``columns``; all that do fail."""

    rule_no: int
    table: str
    columns: tuple[str, ...]

    def broken(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        keys = count_distinct_records(tables[self.table], [col(c) for c in self.columns]).select(*map(col, self.columns))
        return keys.dropna().groupBy(*map(col, self.columns)).agg(F.count("*").alias("_records")).where("_records > 1").drop("_records")


Rule = Condition | Reference | Agreement | Unique


def with_broken_rules(tables: Mapping[str, DataFrame], table: str, rules: Sequence[Rule], folder: str) -> DataFrame:
    """Distinct records of a table with ``broken_rules``, the ascending numbers of the rules they break.

    ``folder`` is a new folder for the values that break rules.
    """
    rows, broken = distinct_records(tables[table]), []
    for rule in sorted(rules, key=lambda rule: rule.rule_no):
        if isinstance(rule, Condition):
            fails = ~F.expr(rule.condition)
        else:
            rule.broken(tables).write.parquet(path := posixpath.join(folder, f"rule-{rule.rule_no}"))
            flag = f"_breaks_{rule.rule_no}"
            found = rows.sparkSession.read.parquet(path).withColumn(flag, F.lit(True))
            rows, fails = rows.join(found, list(rule.columns), "left"), col(flag)
        broken.append(F.when(fails, F.lit(rule.rule_no)))
    return rows.select(*[col(c) for c in tables[table].columns], F.array_compact(F.array(*broken)).alias(BROKEN))


def check_declared_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule], folder: str) -> DataFrame:
    """Check tables against rules; one row per rule says how many distinct records it checked and how many failed.

    ``folder`` is a new folder. Each table's failing records are written below ``failing``, with the
    numbers of all rules they break, and its passing records, unchanged, below ``passing``.
    """
    if len({rule.rule_no for rule in rules}) < len(rules):
        raise ValueError("every rule needs a number of its own")
    report, spark = [], None
    for table in dict.fromkeys(rule.table for rule in rules):
        own, spark = [rule for rule in rules if rule.table == table], tables[table].sparkSession
        checked = with_broken_rules(tables, table, own, posixpath.join(folder, "broken", table)).persist()
        failing, passing = (table_path(posixpath.join(folder, part), table) for part in ("failing", "passing"))
        try:
            checked.where(F.size(BROKEN) > 0).write.parquet(failing)
            checked.where(F.size(BROKEN) == 0).drop(BROKEN).write.parquet(passing)
        finally:
            checked.unpersist()
        quarantine = spark.read.parquet(failing)
        records = quarantine.count() + spark.read.parquet(passing).count()
        failed = dict(quarantine.select(F.explode(BROKEN).alias("rule")).groupBy("rule").count().collect())
        report += [(rule.rule_no, table, records, failed.get(rule.rule_no, 0)) for rule in own]
    if spark is None:
        raise ValueError("no rules are given")
    return spark.createDataFrame(report, REPORT)
