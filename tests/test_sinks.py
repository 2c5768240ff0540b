import os

import pytest
from pyspark.sql import functions as F

from fixtures import frame
from tidyframe import clean
from tidyframe.plans.requests import JobRequest, run_requests
from tidyframe.sinks import files


@pytest.mark.parametrize("fmt", ["csv", "parquet", "avro"])
def test_round_trip(spark, scratch, fmt):
    rows = clean(frame(spark)).standardized
    path = os.path.join(scratch, fmt)
    files.write_data(rows, fmt, path)
    back = files.read_data(spark, fmt, path, rows.schema)
    if fmt == "csv":
        # CSV cannot tell an empty string from null
        rows, back = _empty_as_null(rows), _empty_as_null(back)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def _empty_as_null(df):
    return df.select(
        [F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields]
    )


def test_partitioned_round_trip(spark, scratch):
    rows = clean(frame(spark)).standardized
    path = os.path.join(scratch, "by_year")
    files.write_data(rows, "parquet", path, partition_by="Year")
    assert sorted(d for d in os.listdir(path) if d.startswith("Year=")) == ["Year=2021", "Year=2024"]
    back = files.read_data(spark, "parquet", path, rows.schema).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_single_file_error_report_keeps_padding(spark, scratch):
    invalid = clean(frame(spark)).invalid
    path = os.path.join(scratch, "errors.csv")
    files.write_single_csv(invalid, path)
    assert os.path.isfile(path)
    back = spark.read.schema(invalid.schema).options(**files.csv_read_options()).csv(path)
    assert back.count() == invalid.count()
    assert back.filter("amount = ' 12'").count() == 1
    with open(path) as fh:
        assert fh.readline().startswith("txn_id,customer_id")


def test_single_file_is_written_from_packed_rows(spark, scratch, monkeypatch):
    sizes = {}
    move = files.HadoopFiles.move

    def moved(self, source, target):
        sizes["packed"] = self.size(os.path.join(os.path.dirname(os.path.dirname(source)), "packed"))
        move(self, source, target)

    monkeypatch.setattr(files.HadoopFiles, "move", moved)
    path = os.path.join(scratch, "repeated.csv")
    files.write_single_csv(spark.range(20_000).select(F.lit("the same long text " * 5).alias("text")), path)
    assert os.path.getsize(path) > 20 * sizes["packed"] > 0


@pytest.mark.parametrize("broken", [False, True])
def test_single_file_is_read_in_parallel(spark, scratch, broken):
    texts = [' a "quoted", text ', "carriage\rreturn", "plain", *(["two\nlines"] if broken else [])]
    rows = spark.range(5_000).select("id", F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int")).alias("text"))
    path = os.path.join(scratch, "rows.csv")
    files.write_single_csv(rows, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = files.read_single_csv(spark, path, rows.schema)
        assert (back.rdd.getNumPartitions() > 1) is not broken
        assert sorted(back.collect()) == sorted(rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_empty_error_report_is_one_line(spark, scratch):
    path = os.path.join(scratch, "none.csv")
    files.write_single_csv(clean(frame(spark)).invalid.limit(0), path)
    with open(path) as fh:
        assert fh.read().strip() == files.NO_ERRORS_LINE


def test_requests_run_in_order_and_fail_alone(spark, scratch):
    asked = [
        JobRequest("first", "csv", frame(spark)),
        JobRequest("second", "csv", database={"dialect": "postgresql", "database": "none"}),
        JobRequest("third", "xlsx", frame(spark)),
        JobRequest("first", "parquet", frame(spark), options={"partition_by": "Year"}),
    ]
    rows = run_requests(spark, asked, scratch).collect()
    assert [(row.request_no, row.connection_status, row.total_records_read) for row in rows] == [(1, "Success", 14), (2, "Failed", 0), (3, "Failed", 0), (4, "Success", 14)]
    assert [row.job_status.split(":")[0] for row in rows] == ["Completed", "Failed", "Failed", "Completed"]
    assert [row.connection_url for row in rows] == ["", "jdbc:postgresql://localhost:5432/none", "", ""]
    written = {name: os.path.exists(os.path.join(scratch, name, "output")) for name in ("1_first", "2_second", "3_third", "4_first")}
    assert written == {"1_first": True, "2_second": False, "3_third": False, "4_first": True}
