"""Column names that no table uses yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(rows: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, with underscores before them as long as ``rows`` has such a column in any case."""
    taken, found = {c.lower() for c in rows.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found
