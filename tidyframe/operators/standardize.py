"""Standardisation of valid records.

Five steps run in this order, each on the output of the one before:

1. ``trim_strings``: remove outer U+0020 spaces from every string column;
2. ``upper_branch``: upper-case branch-role columns (a number becomes text);
3. ``standardize_currency``: render currency-role columns (names holding
   ``currency`` or ``amount``) as text, delete all but ``A-Z``, ``0-9``, ``.``
   and ``-``, then upper-case - so ``usd`` becomes the empty string unless
   ``fold_case_first`` is set; timestamps that step 4 converts are skipped;
4. ``convert_dates``: date-role and temporal columns become dates;
5. ``calendar_columns``: from the calendar source (the first column whose name
   holds ``date``) add ``Year``, ``Month``, ``Quarter``, ``Week`` (ISO) and
   ``Day``, replacing same-named columns in place, ignoring case.

Each step is available alone; :func:`standardize` fuses the column rewrites
into one projection and adds the calendar columns in a second one over the
converted date.
"""

from __future__ import annotations

from typing import Dict, List, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyframe.functions.columns import col, strip_currency, trim_spaces
from tidyframe.functions.dates import date_from_text, to_calendar_date
from tidyframe.functions.roles import RoleBinding, RoleOverrides, bind_roles, is_temporal

CALENDAR_COLUMNS = ("Year", "Month", "Quarter", "Week", "Day")


def _calendar_parts(d: Column) -> Dict[str, Column]:
    return {
        "Year": F.year(d),
        "Month": F.month(d),
        "Quarter": F.quarter(d),
        "Week": F.weekofyear(d),
        "Day": F.dayofmonth(d),
    }


def _calendar_select(order: List[str]) -> List[Column]:
    """Project ``order`` and add or replace the calendar columns from ``_calendar_day``."""
    parts = _calendar_parts(F.col("_calendar_day"))
    out: List[Column] = []
    used = set()
    for name in order:
        match = next((k for k in CALENDAR_COLUMNS if k.lower() == name.lower()), None)
        if match is None:
            out.append(col(name))
        elif match not in used:
            out.append(parts[match].alias(match))
            used.add(match)
    out.extend(parts[k].alias(k) for k in CALENDAR_COLUMNS if k not in used)
    return out


def _converted(binding: RoleBinding, fold_case_first: bool, keep_numeric: bool, steps: tuple):
    schema = binding.schema
    exprs: Dict[str, Column] = {}
    types: Dict[str, T.DataType] = {}
    converts = set(binding.date) | set(binding.temporal)
    for field in schema.fields:
        name, data_type = field.name, field.dataType
        c = col(name)
        if "trim" in steps and isinstance(data_type, T.StringType):
            c = trim_spaces(c)
        if "branch" in steps and name in binding.branch:
            c = F.upper(c.cast("string"))
            data_type = T.StringType()
        if "currency" in steps and name in binding.currency:
            skip = is_temporal(data_type) and name in converts
            numeric = isinstance(data_type, T.NumericType)
            if not skip and not (keep_numeric and numeric):
                c = strip_currency(c, fold_case_first)
                data_type = T.StringType()
        if "dates" in steps and name in converts:
            c = to_calendar_date(c, data_type)
            data_type = T.DateType()
        exprs[name] = c
        types[name] = data_type
    return exprs, types, converts


ALL_STEPS = ("trim", "branch", "currency", "dates", "calendar")


def standardize_frame(
    df: DataFrame,
    binding: Optional[RoleBinding] = None,
    fold_case_first: bool = False,
    keep_numeric: bool = False,
    steps: tuple = ALL_STEPS,
) -> DataFrame:
    """Apply the chosen steps to ``df`` (which must have ``binding``'s schema).

    Column rewrites are one projection; the calendar columns come from a
    second projection over the already converted source date, so the date
    text is parsed once per row, not once per calendar column.
    """
    binding = binding or bind_roles(df.schema)
    exprs, types, converts = _converted(binding, fold_case_first, keep_numeric, steps)
    order = [f.name for f in binding.schema.fields]
    first = [exprs[name].alias(name) for name in order]
    if "calendar" not in steps or binding.calendar_source is None:
        return df.select(*first)
    source = binding.calendar_source
    if "dates" in steps and source in converts:
        day = col(source)
    else:
        day = to_calendar_date(col(source), types[source])
    converted = df.select(*first).withColumn("_calendar_day", day)
    return converted.select(*_calendar_select(order))


def standardize(
    df: DataFrame,
    overrides: Optional[RoleOverrides] = None,
    fold_case_first: bool = False,
    keep_numeric: bool = False,
) -> DataFrame:
    """Apply all five steps (rewrites in one projection, calendar columns in a second)."""
    binding = bind_roles(df.schema, overrides)
    return standardize_frame(df, binding, fold_case_first, keep_numeric)


def _one_step(df: DataFrame, step: str, overrides: Optional[RoleOverrides] = None, **kw) -> DataFrame:
    binding = bind_roles(df.schema, overrides)
    return standardize_frame(df, binding, steps=(step,), **kw)


def trim_strings(df: DataFrame) -> DataFrame:
    """Remove outer spaces (U+0020 only) from every string column."""
    return _one_step(df, "trim")


def upper_branch(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Upper-case branch-role columns by full Unicode case rules."""
    return _one_step(df, "branch", overrides)


def standardize_currency(
    df: DataFrame, overrides: Optional[RoleOverrides] = None, fold_case_first: bool = False
) -> DataFrame:
    """Strip currency-role columns to ``A-Z0-9.-`` and upper-case them."""
    return _one_step(df, "currency", overrides, fold_case_first=fold_case_first)


def convert_dates(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Turn date-role text and temporal columns into dates (invalid text gives null)."""
    return _one_step(df, "dates", overrides)


def calendar_columns(df: DataFrame, overrides: Optional[RoleOverrides] = None) -> DataFrame:
    """Add Year, Month, Quarter, ISO Week and Day of the calendar source column."""
    return _one_step(df, "calendar", overrides)


__all__ = [
    "CALENDAR_COLUMNS",
    "calendar_columns",
    "convert_dates",
    "date_from_text",
    "standardize",
    "standardize_frame",
    "standardize_currency",
    "trim_strings",
    "upper_branch",
]
