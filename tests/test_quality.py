import re

import pytest
from pyspark.sql import functions as F

from fixtures import ROWS, frame
from tidyframe import RoleOverrides, clean
from tidyframe.operators import quality
from tidyframe.plans import transactions


def test_labels_match_golden_rows(spark):
    invalid = clean(frame(spark)).invalid.select("txn_id", "validation_errors").collect()
    got = {r.txn_id: r.validation_errors for r in invalid}
    want = {row[0]: errors for _, row, errors in ROWS if errors is not None}
    assert got == want


def test_summary_counts_and_law(spark):
    s = clean(frame(spark)).summary.first()
    assert (s.total_records, s.valid_records, s.invalid_records, s.duplicates_removed) == (14, 4, 8, 2)
    assert s.total_records == s.valid_records + s.invalid_records + s.duplicates_removed


def test_empty_input_gives_zero_counts_and_stable_schema(spark):
    empty = frame(spark).limit(0)
    result = clean(empty)
    s = result.summary.first()
    assert (s.total_records, s.valid_records, s.invalid_records, s.duplicates_removed) == (0, 0, 0, 0)
    assert "validation_errors" in result.invalid.columns


def test_valid_and_invalid_partition_distinct_records(spark):
    df = frame(spark)
    result = clean(df)
    distinct = df.distinct()
    both = result.valid.unionByName(result.invalid.drop("validation_errors"))
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0
    assert result.valid.intersect(result.invalid.drop("validation_errors")).count() == 0


def test_dedupe_keeps_copy_counts(spark):
    out = quality.dedupe_with_copies(frame(spark))
    assert out.agg(F.sum("copies")).first()[0] == 14
    assert out.filter("txn_id = 11").first().copies == 2


def test_nan_and_negative_zero_are_not_negative(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, -0.0), (3, -0.5)], "id bigint, unit_price double")
    rows = quality.rule_violations(df, "negative_numeric").collect()
    assert [r.id for r in rows] == [3]


def test_rule_hit_counts_has_all_rules(spark):
    counts = {r.rule: r.records for r in quality.rule_hit_counts(frame(spark)).collect()}
    assert counts == {
        "nulls": 3,
        "invalid_dates": 2,
        "negative_numeric": 2,
        "numeric_format": 3,
        "negative_string": 1,
        "missing_customer": 3,
    }


def test_required_override_lets_optional_nulls_pass(spark):
    result = clean(frame(spark), overrides=RoleOverrides(required=["txn_id", "customer_id"]))
    valid_ids = {r.txn_id for r in result.valid.collect()}
    assert 6 in valid_ids and 4 not in valid_ids


def test_sample_per_group_bounds(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    out = quality.sample_per_group(df, ["g"], 4, ["id"])
    sizes = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert sizes == {0: 4, 1: 4, 2: 4}
    assert out.distinct().count() == 12


def test_counts_by_digest_tell_records_apart(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", None, nan), ("a", None, nan), ("a", "", 0.0), ("a", "", -0.0), ("", "a", 0.0), ("a", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double").withColumn("m", F.create_map(F.lit("k"), "x"))
    exact = quality.dedupe_with_copies(df).groupBy("x", "copies").count()
    digests = quality.count_distinct_records(df, [F.col("x")]).withColumnRenamed(quality.COUNT, "copies").groupBy("x", "copies").count()
    assert exact.count() == 4 and exact.exceptAll(digests).isEmpty() and digests.exceptAll(exact).isEmpty()


@pytest.mark.parametrize("query", ["validation_summary", "quality_by_batch", "quality_by_branch", "rule_hit_counts"])
def test_counting_shuffles_no_texts(spark, small_tables, query):
    plan = getattr(transactions, query)(spark, small_tables)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any("description" in columns for columns in shuffled)


def _written(rows, folder):
    rows.write.parquet(f"{folder}/bank_txn.parquet")
    return folder


def test_any_errors_of_valid_and_of_no_rows(spark, small_tables, scratch):
    valid = transactions.valid_rows(spark, small_tables)
    assert transactions.any_errors(spark, small_tables).head().has_errors is True
    assert transactions.any_errors(spark, _written(valid, scratch + "/valid")).head().has_errors is False
    assert transactions.any_errors(spark, _written(valid.limit(0), scratch + "/none")).head().has_errors is False


def test_preview_holds_different_quarantined_records(spark, small_tables, scratch):
    invalid = transactions.invalid_rows(spark, small_tables)
    shown = transactions.preview_invalid(spark, small_tables)
    assert shown.count() == shown.distinct().count() == 5
    assert shown.exceptAll(invalid).isEmpty()
    few = _written(invalid.drop("validation_errors").limit(3), scratch + "/few")
    assert transactions.preview_invalid(spark, few).count() == 3


def test_error_sample_holds_every_combination(spark, small_tables):
    invalid = transactions.invalid_rows(spark, small_tables)
    sample = transactions.stratified_error_sample(spark, small_tables)
    counts = {row.validation_errors: row["count"] for row in invalid.groupBy("validation_errors").count().collect()}
    assert {row.validation_errors: row["count"] for row in sample.groupBy("validation_errors").count().collect()} == {e: min(3, n) for e, n in counts.items()}
    assert sample.exceptAll(invalid).isEmpty()


def test_column_profile_counts_each_column_by_itself(spark):
    from tidyframe.operators.profile import column_profile

    rows = [("a", 0.0), (" ", -0.0), ("", float("nan")), (None, float("nan")), ("a", None), ("A", 1.0)]
    found = column_profile(spark.createDataFrame(rows, "value string, number double"))
    assert sorted(map(tuple, found.collect())) == [("number", 1, 0, 3), ("value", 1, 2, 4)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    nothing = column_profile(spark.createDataFrame([], "value string"))
    assert [tuple(row) for row in nothing.collect()] == [("value", 0, 0, 0)]
