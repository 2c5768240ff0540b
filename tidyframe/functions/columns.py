"""Column references and small scalar expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional dot and digits.
PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"

# Characters a currency-like value may keep: capitals, digits, dot and minus.
CURRENCY_DROP = r"[^A-Z0-9.\-]"


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; other white space stays."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """True for a non-null value that is empty once outer spaces are removed."""
    return c.isNotNull() & (F.trim(c.cast("string")) == F.lit(""))


def is_plain_number(c: Column) -> Column:
    """An optional minus, ASCII digits, and optionally a dot and more digits.

    Java regular expressions let ``$`` match before one final line break, so
    ``"12\\n"`` passes, which is the intended tolerance.
    """
    return c.rlike(PLAIN_NUMBER)


def plain_number_below_zero(c: Column) -> Column:
    """A plain number whose value is below zero; ``-0.00`` is zero."""
    return is_plain_number(c) & (c.try_cast("double") < F.lit(0.0))


def strip_currency(c: Column, fold_case_first: bool = False) -> Column:
    """Render as text and keep only ``A-Z``, ``0-9``, ``.`` and ``-``, upper-cased.

    By default the characters are stripped before upper-casing, so lower-case
    letters are lost (``usd`` gives the empty string, ``Eur$`` gives ``E``).
    ``fold_case_first=True`` upper-cases first so lower-case codes survive.
    Numbers become their Spark text form (``1.0E-4``, ``NaN`` -> ``NN``).
    """
    text = c.cast("string")
    if fold_case_first:
        return F.regexp_replace(F.upper(text), CURRENCY_DROP, "")
    return F.upper(F.regexp_replace(text, CURRENCY_DROP, ""))


def exact_amount(c: Column) -> Column:
    """Read amount text as an exact decimal with two places (null if not a number)."""
    return c.try_cast("decimal(38,2)")
