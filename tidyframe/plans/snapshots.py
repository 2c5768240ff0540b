"""Month-end reports of the current transactions.

The current table is carried forward month by month. A month adds what arrived in it as a layer of its
own, so it costs no more than its own rows. The reports tell how the state of each month differs from
that of the month before; all months that lack one are found in a single pass over the table. A report
is kept in a file of its own, so a finished month is not run again, and after a stop the run goes on with
the layers and reports that are missing.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.dates import utc_date
from tidyframe.plans.current import CurrentTransactions
from tidyframe.plans.transactions import transactions
from tidyframe.plans.workspace import job_folder
from tidyframe.sinks.files import HadoopFiles
from tidyframe.sources.files import read_table

ROW = "month_end date, present bigint, corrected bigint, added bigint, removed bigint"


def arrival_months(rows: DataFrame, arrived: str) -> set[dt.date]:
    """First days of the UTC months in which rows arrived; their number grows with the calendar only."""
    return {month for (month,) in rows.select(F.trunc(utc_date(F.col(arrived)), "month")).distinct().collect() if month}


def arrived_in(rows: DataFrame, arrived: str, month: dt.date) -> DataFrame:
    """The rows that arrived in a UTC month, by a range of times that Parquet statistics can prune."""
    first = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    days = calendar.monthrange(month.year, month.month)[1]
    start, end = (F.timestamp_seconds(F.lit(int(time.timestamp()))) for time in (first, first + dt.timedelta(days=days)))
    return rows.where((F.col(arrived) >= start) & (F.col(arrived) < end))


class MonthEnds:
    """The current table under ``root`` and one report for each month that it has taken in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.files = spark, HadoopFiles(spark)
        self.table = CurrentTransactions(spark, posixpath.join(root, "current"))
        self.reports = posixpath.join(root, "months")

    def _finished(self) -> dict[str, str]:
        return {posixpath.basename(path).removesuffix(".json"): path for path in self.files.list(self.reports) if path.endswith(".json")}

    def run(self, landed: DataFrame, changes: DataFrame) -> list[str]:
        """Take in all months that are not finished, in order; return them."""
        finished, versions = self._finished(), {}
        for month in sorted(arrival_months(landed, "ingested_at") | arrival_months(changes, "changed_at")):
            if (name := month.isoformat()) not in finished:
                versions[month] = self.table.advance_by(name, arrived_in(landed, "ingested_at", month), arrived_in(changes, "changed_at", month))
        if versions:
            self._report(versions)
        self.table.note(changes)
        return [month.isoformat() for month in versions]

    def _report(self, versions: dict[dt.date, int]) -> None:
        """Write the reports of months, given the version of the table that each led to."""
        # One row per month: their number grows with the calendar only.
        steps = {row.version: row for row in self.table.steps().collect()}
        for month, version in versions.items():
            until, own = [step for number, step in steps.items() if number <= version], steps.get(version)
            report = {
                "month_end": month.replace(day=calendar.monthrange(month.year, month.month)[1]).isoformat(),
                "present": sum(step.added - step.removed for step in until),
                "corrected": sum(step.corrected for step in until),
                "added": own.added if own else 0,
                "removed": own.removed if own else 0,
            }
            self.files.create_text(posixpath.join(self.reports, f"{month.isoformat()}.json"), json.dumps(report))

    def read(self) -> DataFrame:
        """One row per finished month."""
        return self.spark.read.schema(ROW).json(self.reports)


def month_end_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of the current transactions at the end of every month in which anything arrived."""
    months = MonthEnds(spark, job_folder(spark, "month_end_snapshots", fresh=True))
    months.run(transactions(spark, tables_dir), read_table(spark, tables_dir, "txn_correction"))
    return months.read()
