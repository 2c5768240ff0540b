"""A list of clean-up jobs, each with its own source and options, run in order.

A job that cannot connect, or fails otherwise, is reported as failed; the others still run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidyframe.plans.job import run_job, safe_name
from tidyframe.sources import jdbc

REPORT = (
    "request_no int, table_name string, connection_url string, connection_status string, total_records_read bigint, "
    "valid_records bigint, invalid_records bigint, duplicates_removed bigint, output_format string, job_status string"
)
COUNTS = ("total_records_read", "valid_records", "invalid_records", "duplicates_removed")


@dataclass(frozen=True)
class JobRequest:
    """One job. The table is ``rows``, or else is read from ``database``, the arguments of ``jdbc.connector_for``.

    ``options`` are further arguments of ``run_job``.
    """

    table_name: str
    output_format: str
    rows: DataFrame | None = None
    database: Mapping[str, object] = field(default_factory=dict)
    options: Mapping[str, object] = field(default_factory=dict)

    def url(self) -> str:
        """The address of the database; empty for supplied rows and unsupported databases."""
        try:
            return "" if self.rows is not None else jdbc.connector_for(**self.database).url
        except ValueError:
            return ""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows if self.rows is not None else jdbc.read_table(spark, jdbc.connector_for(**self.database), self.table_name)


def run_requests(spark: SparkSession, requests: Sequence[JobRequest], root: str) -> DataFrame:
    """Run the jobs in order, each under its own folder of ``root``, and report one row for each."""
    report = []
    for number, request in enumerate(requests, 1):
        folder = posixpath.join(root, f"{number}_{safe_name(request.table_name)}")
        row = run_job(spark, lambda one=request: one.read(spark), request.table_name, request.output_format, folder, **request.options).first()
        done = row["connection_status"] == "Success"
        counts = [row[name] for name in COUNTS]
        status = "Completed" if done else row["job_status"]
        report.append((number, request.table_name, request.url(), row["connection_status"], *counts, row["output_format"], status))
    return spark.createDataFrame(report, REPORT)
