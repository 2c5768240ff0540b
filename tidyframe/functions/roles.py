"""Convention-driven column roles.

A column's lower-cased name and its type decide which quality rules and
standardisation steps apply to it. Matching is by substring, so one column can
hold several roles, and names such as ``updated_at`` carry the date role.
Every role can be overridden with an explicit column list (see
:class:`RoleOverrides`), which also guards against over-matching names like
``candidate`` or ``custody``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import types as T

# Role names in the order they are reported.
ROLE_ORDER = ("required", "date", "temporal", "amount", "customer", "text", "branch", "currency")

# Name substrings (lower case) that give a column each name-based role.
DATE_TOKENS = ("date",)
AMOUNT_TOKENS = ("amount", "price", "total")
CUSTOMER_TOKENS = ("customer", "cust")
BRANCH_TOKENS = ("branch",)
CURRENCY_TOKENS = ("currency", "amount")

_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)
_ATOMIC = (T.AtomicType,)


def _has(name: str, tokens: Sequence[str]) -> bool:
    lowered = name.lower()
    return any(token in lowered for token in tokens)


def is_temporal(data_type: T.DataType) -> bool:
    return isinstance(data_type, _TEMPORAL)


@dataclass(frozen=True)
class RoleOverrides:
    """Explicit column lists that replace the name-based choice of a role.

    ``None`` keeps the convention. ``required`` lists the columns whose null
    rejects a row (all columns by default).
    """

    required: Optional[Sequence[str]] = None
    date: Optional[Sequence[str]] = None
    amount: Optional[Sequence[str]] = None
    customer: Optional[Sequence[str]] = None
    branch: Optional[Sequence[str]] = None
    currency: Optional[Sequence[str]] = None
    calendar_source: Optional[str] = None


@dataclass(frozen=True)
class RoleBinding:
    """The columns bound to each role for one schema, in table order."""

    schema: T.StructType
    required: tuple
    date: tuple
    temporal: tuple
    amount: tuple
    customer: tuple
    text: tuple
    branch: tuple
    currency: tuple
    calendar_source: Optional[str]

    def roles_of(self, name: str) -> list:
        return [role for role in ROLE_ORDER if name in getattr(self, role)]

    def data_type(self, name: str) -> T.DataType:
        return self.schema[name].dataType


def bind_roles(schema: T.StructType, overrides: Optional[RoleOverrides] = None) -> RoleBinding:
    """Assign roles to the columns of ``schema`` by name and type."""
    o = overrides or RoleOverrides()
    fields = list(schema.fields)
    names = [f.name for f in fields]

    def pick(explicit, default):
        if explicit is None:
            return tuple(default)
        missing = [c for c in explicit if c not in names]
        if missing:
            raise ValueError(f"unknown columns in role override: {missing}")
        return tuple(n for n in names if n in set(explicit))

    atomic = [f for f in fields if isinstance(f.dataType, _ATOMIC)]
    date = pick(o.date, [f.name for f in atomic if _has(f.name, DATE_TOKENS)])
    amount = pick(
        o.amount,
        [
            f.name
            for f in fields
            if _has(f.name, AMOUNT_TOKENS) and isinstance(f.dataType, (T.NumericType, T.StringType))
        ],
    )
    customer = pick(o.customer, [f.name for f in atomic if _has(f.name, CUSTOMER_TOKENS)])
    branch = pick(o.branch, [f.name for f in atomic if _has(f.name, BRANCH_TOKENS)])
    currency = pick(
        o.currency,
        [f.name for f in atomic if _has(f.name, CURRENCY_TOKENS) and not is_temporal(f.dataType)],
    )
    if o.calendar_source is not None:
        if o.calendar_source not in names:
            raise ValueError(f"unknown calendar source column: {o.calendar_source}")
        calendar = o.calendar_source
    else:
        calendar = next((f.name for f in atomic if _has(f.name, DATE_TOKENS)), None)
    return RoleBinding(
        schema=schema,
        required=pick(o.required, names),
        date=date,
        temporal=tuple(f.name for f in fields if is_temporal(f.dataType)),
        amount=amount,
        customer=customer,
        text=tuple(f.name for f in fields if isinstance(f.dataType, T.StringType)),
        branch=branch,
        currency=currency,
        calendar_source=calendar,
    )


def name_roles(field: T.StructField) -> list:
    """Roles a column receives from its name and type alone, in report order."""
    name, data_type = field.name, field.dataType
    roles = ["required"]
    if _has(name, DATE_TOKENS):
        roles.append("date")
    if is_temporal(data_type):
        roles.append("temporal")
    if _has(name, AMOUNT_TOKENS) and isinstance(data_type, (T.NumericType, T.StringType)):
        roles.append("amount")
    if _has(name, CUSTOMER_TOKENS):
        roles.append("customer")
    if isinstance(data_type, T.StringType):
        roles.append("text")
    if _has(name, BRANCH_TOKENS):
        roles.append("branch")
    if _has(name, CURRENCY_TOKENS):
        roles.append("currency")
    return roles
