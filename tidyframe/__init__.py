"""tidyframe: convention-driven data quality and standardisation on Spark.

Turns raw relational tables into analytics-ready datasets: exact
de-duplication, quality rules chosen from column names and types, a
quarantine of bad records labelled with their reasons, standardised text,
currency and dates, calendar columns, and file sinks with error and execution
reports. Every step is a lazy DataFrame transformation.
"""

from tidyframe.functions.roles import RoleOverrides, bind_roles
from tidyframe.plans.pipeline import Cleaned, clean, clean_rows

__all__ = ["Cleaned", "RoleOverrides", "bind_roles", "clean", "clean_rows"]
