"""De-duplication, rule evaluation, quarantine split and run summaries.

The whole validation runs as one scan and one shuffle:

1. group by every column and keep each distinct record's copy count;
2. evaluate the rules as one projection that yields ``validation_errors``
   and a validity flag;
3. valid and invalid records are two filters on that flag.

Because the rules read only grouping columns, Catalyst pushes a rule filter
below the de-duplicating aggregate, so queries that need only the invalid (or
only the valid) side shuffle just that side. Grouping compares raw values:
null equals null, NaN equals NaN and 0.0 equals -0.0.
"""

from __future__ import annotations

from typing import Iterable, List, Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.columns import col
from tidyframe.functions.roles import RoleOverrides
from tidyframe.operators.rules import RULE_KINDS, Rule, any_rule, error_labels, rules_for

ERRORS = "validation_errors"
COPIES = "copies"
# Columns of assessed frames beside the record's own: number of copies, error
# labels, and a flag that is true when no rule fires.
COUNT = "__copies"
LABELS = "__errors"
VALID_FLAG = "__valid"


def _fresh(df: DataFrame, base: str) -> str:
    name = base
    while name in df.columns:
        name = "_" + name
    return name


def check_comparable(df: DataFrame) -> None:
    """Raise a clear error for columns whose values cannot be compared for equality."""
    variant = getattr(T, "VariantType", None)
    bad = [f.name for f in df.schema.fields if variant is not None and isinstance(f.dataType, variant)]
    if bad:
        raise TypeError(f"variant columns cannot be de-duplicated; cast them to string or JSON first: {bad}")


def dedupe_with_copies(df: DataFrame, copies: str = COPIES) -> DataFrame:
    """One row per distinct record with ``copies``, the number of input rows equal to it.

    Map-side partial aggregation collapses copies before the shuffle. The
    grouping key is the whole record, so a hot customer or branch does not
    make a hot key.
    """
    if copies in df.columns:
        raise ValueError(f"column {copies!r} already exists")
    check_comparable(df)
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(copies))


def distinct_records(df: DataFrame) -> DataFrame:
    """Distinct records on raw values (an aggregate, so maps are accepted too)."""
    check_comparable(df)
    count = _fresh(df, "n")
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count)).drop(count)


def assess(
    df: DataFrame,
    rules: Optional[List[Rule]] = None,
    overrides: Optional[RoleOverrides] = None,
    copies: str = COUNT,
) -> DataFrame:
    """Distinct records with their number of copies, error labels ("" when valid) and a validity flag.

    The flag is a plain boolean (no rule fires), so filters on it short-circuit
    and Catalyst can evaluate them before the shuffle; the label text is only
    built where it is kept.
    """
    rules = rules_for(df.schema, overrides) if rules is None else rules
    columns = df.columns
    return dedupe_with_copies(df, copies).select(
        *[col(c) for c in columns],
        col(copies),
        error_labels(rules).alias(LABELS),
        (~any_rule(rules)).alias(VALID_FLAG),
    )


def is_valid() -> Column:
    return col(VALID_FLAG)


def valid_part(assessed: DataFrame, copies: str = COUNT) -> DataFrame:
    """Distinct records breaking no rule, with the input's columns."""
    return assessed.filter(is_valid()).drop(copies, LABELS, VALID_FLAG)


def invalid_part(assessed: DataFrame, copies: str = COUNT) -> DataFrame:
    """Distinct records breaking a rule, with ``validation_errors``; an input column so named is replaced."""
    return assessed.filter(~is_valid()).withColumn(ERRORS, col(LABELS)).drop(copies, LABELS, VALID_FLAG)


def valid_rows(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Distinct records of ``df`` that break no rule, unchanged."""
    return valid_part(assess(df, overrides=overrides))


def invalid_rows(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Distinct records of ``df`` that break a rule, labelled with the reasons."""
    return invalid_part(assess(df, overrides=overrides))


def rule_violations(df: DataFrame, kind: str, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Distinct records breaking one kind of rule, with the input's columns.

    The rule filter runs before the de-duplicating shuffle.
    """
    if kind not in RULE_KINDS:
        raise ValueError(f"unknown rule kind {kind!r}; expected one of {RULE_KINDS}")
    rules = rules_for(df.schema, overrides)
    return distinct_records(df.filter(any_rule(rules, kind)))


def summary_columns(copies: str = COUNT) -> List[Column]:
    """Aggregate expressions for the four run counts over an assessed frame."""
    total = F.coalesce(F.sum(col(copies)), F.lit(0)).cast("bigint")
    valid = F.count_if(is_valid()).cast("bigint")
    invalid = F.count_if(~is_valid()).cast("bigint")
    return [
        total.alias("total_records"),
        valid.alias("valid_records"),
        invalid.alias("invalid_records"),
        (total - F.count(F.lit(1))).cast("bigint").alias("duplicates_removed"),
    ]


def summarize(assessed: DataFrame, copies: str = COUNT) -> DataFrame:
    """One row: total_records, valid_records, invalid_records, duplicates_removed."""
    return assessed.agg(*summary_columns(copies))


def summarize_by(assessed: DataFrame, key: Column, key_name: str, copies: str = COUNT) -> DataFrame:
    """The four run counts per value of ``key`` (a function of the record).

    The key must be constant across copies of a record, which holds for any
    expression over the record's own columns.
    """
    return (
        assessed.groupBy(key.alias(key_name))
        .agg(*summary_columns(copies))
        .select(key_name, "total_records", "valid_records", "invalid_records", "duplicates_removed")
    )


def record_digest(df: DataFrame) -> List[Column]:
    """Two 64-bit hashes of the whole record, equal for equal records only, but for a chance of 2**-128.

    Hashing skips nulls, so a text that marks the null columns is hashed too.
    """

    def hashable(name: str) -> Column:
        return F.array_sort(F.map_entries(col(name))) if isinstance(df.schema[name].dataType, T.MapType) else col(name)

    nulls = F.concat(*[F.when(col(c).isNull(), "1").otherwise("0") for c in df.columns])
    values = [nulls, *[hashable(c) for c in df.columns]]
    return [F.xxhash64(*values).alias("__digest"), F.xxhash64(F.lit(1), *values).alias("__digest2")]


def count_distinct_records(df: DataFrame, facts: List[Column]) -> DataFrame:
    """One row per distinct record with its number of copies and ``facts``, expressions over the record.

    Only digests and facts are shuffled, not the record, so this is the way to count records.
    """
    check_comparable(df)
    facted = df.select(*record_digest(df), *facts)
    return facted.groupBy(*[col(c) for c in facted.columns]).agg(F.count(F.lit(1)).alias(COUNT)).drop("__digest", "__digest2")


def validity_counts(df: DataFrame, key: Optional[Column] = None, key_name: str = "", overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """The four run counts of ``df``, or of each value of ``key``, an expression over the record."""
    valid = (~any_rule(rules_for(df.schema, overrides))).alias(VALID_FLAG)
    if key is None:
        return summarize(count_distinct_records(df, [valid]))
    return summarize_by(count_distinct_records(df, [valid, key.alias(key_name)]), col(key_name), key_name)


def rule_hit_counts(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Distinct records breaking each rule kind; six rows, zeros included."""
    rules = rules_for(df.schema, overrides)
    distinct = count_distinct_records(df, [any_rule(rules, kind).alias(kind) for kind in RULE_KINDS])
    counts = distinct.agg(*[F.count_if(col(kind)).cast("bigint").alias(kind) for kind in RULE_KINDS])
    stack = ", ".join(f"'{k}', `{k}`" for k in RULE_KINDS)
    return counts.selectExpr(f"stack({len(RULE_KINDS)}, {stack}) AS (rule, records)")


def error_combination_counts(invalid: DataFrame) -> DataFrame:
    """Invalid records per exact ``validation_errors`` text."""
    return invalid.groupBy(ERRORS).agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def preview(invalid: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` invalid records (all of them if fewer); which ones is unspecified."""
    return invalid.limit(n)


def sample_per_group(df: DataFrame, group: Iterable[str], k: int, tie_breaker: Iterable[str]) -> DataFrame:
    """Up to ``k`` rows per group, chosen by a hash of the row.

    ``row_number() <= k`` over a window lets Spark plan a partial window group
    limit before the shuffle, so every map task sends at most ``k`` rows per
    group and a huge group never reaches one task whole.
    """
    group = list(group)
    tie_breaker = list(tie_breaker)
    rank = _fresh(df, "rank")
    order = [F.xxhash64(*[col(c) for c in tie_breaker])] + [col(c) for c in tie_breaker]
    window = Window.partitionBy(*[col(c) for c in group]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(col(rank) <= k).drop(rank)
