"""Declared rules and column references, against plain loops over the same rows."""

import os

import pytest

from tidyframe.operators.declared import Agreement, Condition, Reference, Unique, check_declared_rules
from tidyframe.operators.links import column_links
from tidyframe.plans import audits


def _values(rows, column, is_text):
    """Filled values of a column, as they are compared."""
    found = [row[column] for row in rows if row[column] is not None]
    return [value for value in (v.strip(" ").upper() for v in found) if value] if is_text else found


def _links(tables):
    columns = []
    for table, frame in tables.items():
        rows = frame.collect()
        for name, kind in frame.dtypes:
            if kind in ("string", "int", "bigint"):
                columns.append((table, name, kind == "string", _values(rows, name, kind == "string")))
    found = set()
    for table, name, is_text, values in columns:
        for other, other_name, other_is_text, others in columns:
            if table != other and is_text == other_is_text and values:
                known = set(others)
                matched = sum(value in known for value in values)
                if 100 * matched >= 85 * len(values):
                    found.add((table, name, other, other_name, len(values), matched, len(known) == len(others)))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_equal_a_loop_over_all_pairs_of_columns(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    frames = {name: audits.read_table(spark, tables, name) for name in audits.RAW_TABLES}
    expected = _links(frames)
    assert ("bank_account", "branch_name", "bank_branch", "branch_name") in {link[:4] for link in expected}
    assert {tuple(row) for row in audits.table_links(spark, tables).collect()} == expected


def test_links_of_odd_columns(spark):
    left = spark.createDataFrame([(" a", 1, None, 1.5), ("B ", 2, None, 2.5), ("", None, None, 0.0)], "t string, n int, nothing string, d double")
    right = spark.createDataFrame([("A", 1), ("b", 2), ("b", 3)], "`a.b` string, m bigint")
    found = {tuple(row) for row in column_links({"left": left, "right": right}).collect()}
    assert found == {("left", "t", "right", "a.b", 2, 2, False), ("left", "n", "right", "m", 2, 2, True), ("right", "a.b", "left", "t", 3, 3, True)}
    assert column_links({"left": left.limit(0), "right": right.limit(0)}).isEmpty()


RULES = (
    Condition(7, "sale", "price > 0"),
    Reference(1, "sale", ("shop",), "shop", ("id",)),
    Agreement(3, "sale", "shop", "town", "shop", "id", "city"),
    Unique(2, "sale", ("price", "day")),
    Reference(9, "shop", ("city", "id"), "sale", ("town", "shop")),
)


def _check(spark, rules, folder):
    sales = [(1, "Ulm", 5, 1), (1, "Ulm", 5, 1), (1, "ulm", 0, 2), (4, "Bonn", 3, 3), (None, None, None, None), (1, None, 3, 3), (2, "Bonn", None, 3)]
    shops = [(1, "Ulm"), (2, "Bonn"), (3, None), (3, "Jena")]
    tables = {
        "sale": spark.createDataFrame(sales, "shop int, town string, price int, day int"),
        "shop": spark.createDataFrame(shops, "id int, city string"),
    }
    return {row.rule_no: tuple(row)[1:] for row in check_declared_rules(tables, rules, folder).collect()}


def test_declared_rules_set_failing_records_apart(spark, scratch):
    found = _check(spark, RULES, scratch + "/all")
    assert found == {7: ("sale", 6, 1), 1: ("sale", 6, 1), 3: ("sale", 6, 1), 2: ("sale", 6, 2), 9: ("shop", 4, 1)}
    failing = spark.read.parquet(scratch + "/all/failing/sale.parquet").collect()
    assert {(row.shop, row.town): row.broken_rules for row in failing} == {(1, "ulm"): [3, 7], (4, "Bonn"): [1, 2], (1, None): [2]}
    passing = spark.read.parquet(scratch + "/all/passing/sale.parquet")
    assert passing.dtypes == [("shop", "int"), ("town", "string"), ("price", "int"), ("day", "int")]
    assert {tuple(row) for row in passing.collect()} == {(1, "Ulm", 5, 1), (None,) * 4, (2, "Bonn", None, 3)}


def test_a_rule_does_not_change_the_results_of_others(spark, scratch):
    every = _check(spark, RULES, scratch + "/all")
    assert _check(spark, RULES[2:4], scratch + "/some") == {number: every[number] for number in (3, 2)}
    with pytest.raises(ValueError, match="number of its own"):
        _check(spark, [RULES[0], RULES[0]], scratch + "/twice")
