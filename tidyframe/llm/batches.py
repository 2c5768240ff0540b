"""How much text Spark hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = "1000"
BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Set the session to Arrow batches of at most ROWS rows and about BYTES bytes.

    Spark's default of 10,000 rows or 64 MB is held several times over by an executor, as Arrow
    data and as Python strings, for each of its tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES)
