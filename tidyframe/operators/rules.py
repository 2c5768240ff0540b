"""Quality rules: labelled predicates generated from a table's column roles.

A rule is true when a row is bad. The default list, in label order, is:

* ``nulls`` - any required column is null (label ``Null values``, once per row);
* ``invalid_dates`` - per date-role column, non-null text that is not a date;
* per amount-role column: numeric ``< 0`` (``negative_numeric``), or for text
  ``numeric_format`` (not a plain number) and ``negative_string`` (a plain
  number below zero); the numeric and string negatives share the label
  ``Negative amounts``;
* ``missing_customer`` - per customer-role column, null or blank.

A label repeats once per offending column. Every predicate is null-safe
(``coalesce`` to false), so a rule never hides a row by evaluating to null.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import List, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.columns import col, is_blank, is_plain_number, plain_number_below_zero
from tidyframe.functions.dates import is_invalid_date_value
from tidyframe.functions.roles import RoleBinding, RoleOverrides, bind_roles

LABEL_NULLS = "Null values"
LABEL_DATES = "Invalid dates"
LABEL_NEGATIVE = "Negative amounts"
LABEL_FORMAT = "Invalid numeric data"
LABEL_CUSTOMER = "Missing customer id"

# Rule kinds in the order used by rule counts.
RULE_KINDS = (
    "nulls",
    "invalid_dates",
    "negative_numeric",
    "numeric_format",
    "negative_string",
    "missing_customer",
)


@dataclass(frozen=True)
class Rule:
    """One labelled predicate; ``condition`` is true when the row is bad."""

    kind: str
    label: str
    column: Optional[str]
    condition: Column


def any_of(conditions: List[Column]) -> Column:
    """OR of ``conditions`` as a balanced tree, so very wide tables stay shallow."""
    if not conditions:
        return F.lit(False)
    while len(conditions) > 1:
        paired = [a | b for a, b in zip(conditions[0::2], conditions[1::2])]
        if len(conditions) % 2:
            paired.append(conditions[-1])
        conditions = paired
    return conditions[0]


def default_rules(binding: RoleBinding) -> List[Rule]:
    """The rule list for a role binding, in label order."""
    rules: List[Rule] = []
    if binding.required:
        any_null = any_of([col(name).isNull() for name in binding.required])
        rules.append(Rule("nulls", LABEL_NULLS, None, any_null))
    for name in binding.date:
        cond = is_invalid_date_value(col(name), binding.data_type(name))
        rules.append(Rule("invalid_dates", LABEL_DATES, name, cond))
    for name in binding.amount:
        data_type = binding.data_type(name)
        c = col(name)
        if isinstance(data_type, T.NumericType):
            rules.append(Rule("negative_numeric", LABEL_NEGATIVE, name, c < F.lit(0)))
        elif isinstance(data_type, T.StringType):
            rules.append(Rule("numeric_format", LABEL_FORMAT, name, c.isNotNull() & ~is_plain_number(c)))
            rules.append(Rule("negative_string", LABEL_NEGATIVE, name, plain_number_below_zero(c)))
    for name in binding.customer:
        c = col(name)
        rules.append(Rule("missing_customer", LABEL_CUSTOMER, name, c.isNull() | is_blank(c)))
    return [Rule(r.kind, r.label, r.column, F.coalesce(r.condition, F.lit(False))) for r in rules]


def rules_for(schema: T.StructType, overrides: Optional[RoleOverrides] = None) -> List[Rule]:
    """Bind roles for ``schema`` and return its default rules."""
    return default_rules(bind_roles(schema, overrides))


def error_labels(rules: List[Rule]) -> Column:
    """The labels of the rules that fire, joined by ``"; "`` ("" when none fire)."""
    if not rules:
        return F.lit("")
    return F.array_join(F.array(*[F.when(r.condition, F.lit(r.label)) for r in rules]), "; ")


def any_rule(rules: List[Rule], kind: Optional[str] = None) -> Column:
    """True when any rule (of one kind, if given) fires."""
    return any_of([r.condition for r in rules if kind is None or r.kind == kind])
