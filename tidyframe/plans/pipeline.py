"""Validate-and-standardise pipeline over any DataFrame.

``clean(df)`` binds roles from the schema, de-duplicates, evaluates the rules
once and exposes the quarantine split, the summary and the standardised valid
rows - all lazily, over one shared plan. Nothing runs until a caller acts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame

from tidyframe.functions.roles import RoleBinding, RoleOverrides, bind_roles
from tidyframe.operators import quality
from tidyframe.operators.rules import default_rules
from tidyframe.operators.standardize import standardize_frame


@dataclass(frozen=True)
class Cleaned:
    """The lazy outputs of one validation run."""

    binding: RoleBinding
    assessed: DataFrame
    fold_case_first: bool = False
    keep_numeric: bool = False

    @property
    def valid(self) -> DataFrame:
        return quality.valid_part(self.assessed)

    @property
    def invalid(self) -> DataFrame:
        return quality.invalid_part(self.assessed)

    @property
    def summary(self) -> DataFrame:
        return quality.summarize(self.assessed)

    @property
    def standardized(self) -> DataFrame:
        return standardize_frame(self.valid, self.binding, self.fold_case_first, self.keep_numeric)

    def persist(self, storage_level=None) -> "Cleaned":
        from pyspark import StorageLevel

        self.assessed.persist(storage_level or StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.assessed.unpersist()


def clean(
    df: DataFrame,
    overrides: Optional[RoleOverrides] = None,
    fold_case_first: bool = False,
    keep_numeric: bool = False,
) -> Cleaned:
    """Bind roles, de-duplicate and evaluate the rules of ``df``."""
    binding = bind_roles(df.schema, overrides)
    assessed = quality.assess(df, default_rules(binding))
    return Cleaned(binding, assessed, fold_case_first, keep_numeric)


def clean_rows(df: DataFrame, overrides: Optional[RoleOverrides] = None, fold_case_first: bool = False) -> DataFrame:
    """Valid distinct records, standardised, with calendar columns."""
    return clean(df, overrides, fold_case_first).standardized
