"""File sinks: data exports, the single-file error report and the text report.

File operations go through Hadoop's ``FileSystem`` API from the Spark JVM, so
the same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import posixpath
import uuid
import warnings
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet", "avro")

# Spark's Avro source, addressed by class so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Timestamps written to CSV keep microseconds and the zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

NO_ERRORS_LINE = "No validation errors detected."


class UnsupportedFormat(ValueError):
    pass


def check_format(output_format: str) -> str:
    fmt = (output_format or "").strip().lower()
    if fmt not in FORMATS:
        raise UnsupportedFormat(f"Unsupported format: {output_format!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def csv_options() -> dict:
    """CSV options that keep values exact: padding kept, RFC 4180 quoting, microseconds."""
    return {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "quote": '"',
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
    }


def csv_read_options() -> dict:
    opts = csv_options()
    opts["multiLine"] = "true"
    return opts


def csv_ready(df: DataFrame) -> DataFrame:
    """Render array, map and struct columns as JSON text, which CSV can hold."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    if not any(isinstance(f.dataType, nested) for f in df.schema.fields):
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        cols.append(F.to_json(c).alias(f.name) if isinstance(f.dataType, nested) else c)
    return df.select(*cols)


def write_data(df: DataFrame, output_format: str, path: str, partition_by: Optional[str] = None) -> str:
    """Write ``df`` to ``path`` as CSV, Parquet (Snappy) or Avro, replacing earlier output.

    ``partition_by`` names one column to split Parquet or Avro output into
    subfolders; CSV output is never partitioned, and nested values are written
    to CSV as JSON text.
    """
    fmt = check_format(output_format)
    writer = df.write.mode("overwrite")
    if partition_by and fmt == "csv":
        warnings.warn(f"CSV output is not partitioned; ignoring partition column {partition_by!r}", stacklevel=2)
    if partition_by and fmt != "csv":
        if partition_by not in df.columns:
            raise ValueError(f"partition column {partition_by!r} is not in the data")
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer = csv_ready(df).write.mode("overwrite")
        writer.options(**csv_options()).csv(path)
    elif fmt == "parquet":
        writer.option("compression", "snappy").parquet(path)
    else:
        writer.format(AVRO_FORMAT).save(path)
    return path


def read_data(spark: SparkSession, output_format: str, path: str, schema=None) -> DataFrame:
    """Read back a folder written by :func:`write_data`."""
    fmt = check_format(output_format)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**csv_read_options()).csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.format(AVRO_FORMAT).load(path)


class HadoopFiles:
    """Small file operations through the JVM's Hadoop ``FileSystem``."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files in a folder."""
        return self._fs(path).getContentSummary(self._path(path)).getLength()

    def delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list(self, path: str) -> list:
        if not self.exists(path):
            return []
        return [s.getPath().toString() for s in self._fs(path).listStatus(self._path(path))]

    def _stage(self, path: str, text: str):
        """Write text under a hidden name beside ``path``, to be renamed."""
        folder, name = posixpath.split(path)
        staged = self._path(posixpath.join(folder, f".{name}.{uuid.uuid4().hex}"))
        stream = self._fs(path).create(staged, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return staged

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, replacing any earlier one once the text is complete."""
        fs, target, staged = self._fs(path), self._path(path), self._stage(path, text)
        if fs.exists(target):
            fs.delete(target, False)
        if not fs.rename(staged, target):
            raise OSError(f"cannot write {path}")

    def create_text(self, path: str, text: str) -> None:
        """Write a small text file that must be new; FileExistsError if another writer came first.

        Where a rename never replaces a file, as on HDFS, exactly one of two writers succeeds.
        """
        fs, target, staged = self._fs(path), self._path(path), self._stage(path, text)
        if fs.exists(target) or not fs.rename(staged, target):
            fs.delete(staged, False)
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file within its file system, replacing any earlier one."""
        fs, path = self._fs(target), self._path(target)
        fs.mkdirs(path.getParent())
        if fs.exists(path):
            fs.delete(path, False)
        if not fs.rename(self._path(source), path):
            raise OSError(f"cannot write {target}")


def write_single_csv(df: DataFrame, path: str, empty_line: str = NO_ERRORS_LINE) -> str:
    """Write ``df`` as one CSV file with a header at ``path``, replacing any earlier file.

    One file has one writer. All tasks first pack the rows by column into a staging folder made for
    this call, so that the single task which turns them into text reads far less than the text holds;
    the file is then renamed. The Spark driver handles no rows. With no rows the file holds only
    ``empty_line``.
    """
    spark, files = df.sparkSession, HadoopFiles(df.sparkSession)
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    packed, text = posixpath.join(staging, "packed"), posixpath.join(staging, "text")
    rows = csv_ready(df)
    try:
        rows.hint("rebalance").write.option("compression", "zstd").parquet(packed)
        stored = spark.read.schema(rows.schema).parquet(packed)
        if stored.isEmpty():
            files.write_text(path, empty_line + "\n")
        else:
            stored.coalesce(1).write.options(**csv_options()).csv(text)
            files.move(next(part for part in files.list(text) if posixpath.basename(part).startswith("part-")), path)
    finally:
        if files.exists(staging):
            files.delete(staging)
    return path


def read_single_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a file of :func:`write_single_csv`, in parallel unless a value holds a line break.

    Where every line has an even number of quotes, each line is a whole record, and tasks can start
    at any of them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    whole = spark.read.option("lineSep", "\n").text(path).where(quotes % 2 == 1).isEmpty()
    options = csv_options() | {"lineSep": "\n"} if whole else csv_read_options()
    return spark.read.schema(schema).options(**options).csv(path)
