"""Merging monthly snapshots into validity ranges; rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from registrylake.sources import history

SCHEMA = "k string, v string"
MONTHS = ["2024-01", "2024-02", "2024-04", "2024-05", "2024-12", "2025-01"]


def day(text):
    return datetime.date.fromisoformat(text)


def merged(spark, root, snapshots):
    for month, rows in snapshots:
        assert history.add_month(root, month, spark.createDataFrame(rows, SCHEMA))
    return history.read_history(spark, root, spark.createDataFrame([], SCHEMA).schema)


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_values_that_vanish_and_return(spark, scratch):
    ranges = merged(spark, scratch, [
        ("2024-11", [("a", "1"), ("a", "1"), ("b", None), ("c", "x")]),
        ("2024-12", [("a", "1"), ("c", "y"), ("c", "y")]),
        ("2025-01", [("a", "1"), ("b", None), ("c", "x"), (None, None)]),
    ])
    assert as_rows(ranges) == sorted([
        ("a", "1", day("2024-11-01"), None),
        ("b", None, day("2024-11-01"), day("2024-12-01")), ("b", None, day("2025-01-01"), None),
        ("c", "x", day("2024-11-01"), day("2024-12-01")), ("c", "x", day("2025-01-01"), None),
        ("c", "y", day("2024-12-01"), day("2025-01-01")), (None, None, day("2025-01-01"), None),
    ], key=str)


def test_every_month_can_be_rebuilt(spark, scratch):
    rng = random.Random(4)
    values = [(k, v) for k in ("a", "b", None) for v in ("1", "2", None)]
    snapshots = [(m, [v for v in values if rng.random() < 0.5] * 2) for m in MONTHS]
    ranges = merged(spark, scratch, snapshots)
    for month, rows in snapshots:
        assert as_rows(history.rows_of_month(ranges, month)) == sorted(set(rows), key=str), month
    assert ranges.groupBy("k", "v", "valid_from").count().filter("count > 1").isEmpty()


def test_the_newest_month_again_changes_nothing(spark, scratch):
    before = as_rows(merged(spark, scratch, [("2024-01", [("a", "1")]), ("2024-02", [("b", "1")])]))
    again = spark.createDataFrame([("z", "9")], SCHEMA)
    assert not history.add_month(scratch, "2024-02", again)
    assert as_rows(history.read_history(spark, scratch, again.schema)) == before
    with pytest.raises(ValueError, match="older"):
        history.add_month(scratch, "2023-12", again)


def test_a_failed_month_leaves_the_history(spark, scratch):
    before = as_rows(merged(spark, scratch, [("2024-01", [("a", "1"), ("b", "1")])]))
    good = spark.createDataFrame([("a", "1"), ("c", "1")], SCHEMA)
    bad = good.withColumn("v", F.when(F.col("k") == "c", F.raise_error(F.lit("lost file")).cast("string")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost file"):
        history.add_month(scratch, "2024-02", bad)
    assert as_rows(history.read_history(spark, scratch, good.schema)) == before
    assert history.add_month(scratch, "2024-02", good)
    assert as_rows(history.rows_of_month(history.read_history(spark, scratch, good.schema), "2024-02")) == [("a", "1"), ("c", "1")]


def test_changes_between_months(spark, scratch):
    schema = "k string, v string, w string"
    for month, rows in [
        ("2024-01", [("same", "1", "1"), ("new value", "1", None), ("gone", "1", "1"), ("two rows", "1", "1"), ("two rows", "2", "1")]),
        ("2024-03", [("new value", "9", None), ("passing", "1", "1")]),
        ("2024-05", [("same", "1", "1"), ("new value", "1", "2"), ("fresh", None, "1"), ("two rows", "1", "1"), ("two rows", "3", "1")]),
    ]:
        history.add_month(scratch, month, spark.createDataFrame(rows, schema))
    ranges = history.read_history(spark, scratch, spark.createDataFrame([], schema).schema)
    assert as_rows(history.changes_between(ranges, "2024-01", "2024-05", ["k"])) == sorted([
        ("new value", "changed", ["w"]), ("gone", "removed", []), ("fresh", "added", []), ("two rows", "changed", ["v"]),
    ], key=str)
    assert history.changes_between(ranges, "2024-03", "2024-03", ["k"]).isEmpty()


def test_changes_shuffle_the_rows_once(spark, scratch):
    for month, value in (("2024-01", "1"), ("2024-02", "2")):
        history.add_month(scratch, month, spark.createDataFrame([("a", value)], SCHEMA))
    found = history.changes_between(history.read_history(spark, scratch, spark.createDataFrame([], SCHEMA).schema), "2024-01", "2024-02", ["k"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert as_rows(found) == [("a", "changed", ["v"])]


def test_any_value_comes_back_unchanged(spark, scratch):
    schema = "k string, n int, v string, d date"
    rows = [("", None, None, day("2024-02-29")), (None, 1, "", None), ('a"\\,]', 2, "\x00\t\r\n\x85\u2028é–\U0001f600", None), (" x ", 2, "null", None)]
    snapshot = spark.createDataFrame(rows, schema)
    history.add_month(scratch, "2024-01", snapshot)
    history.add_month(scratch, "2024-02", snapshot)
    ranges = history.read_history(spark, scratch, snapshot.schema)
    assert as_rows(ranges) == sorted([(*row, day("2024-01-01"), None) for row in rows], key=str)
