"""Each data-quality check on small inputs that pass and inputs that fail."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from martlet.operators import checks
from martlet.operators.checks import Check, run_checks
from pyspark.sql import functions as F


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=lambda t: [(v is None, str(v)) for v in t])


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id bigint")
    assert checks.check_not_null(df, "id").count() == 2
    assert _rows(checks.check_unique(df, "id")) == [(2, 2)]
    assert checks.check_unique(spark.createDataFrame([(1,), (None,), (None,)], "id bigint"), "id").count() == 0


def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (11,), (5,), (None,)], "id bigint")
    assert checks.check_accepted_range(df, "id", -1, 11).count() == 0
    assert _rows(checks.check_accepted_range(df, "id", -1, 11, inclusive=False)) == [(-1,), (11,)]
    assert _rows(checks.check_accepted_range(df, "id", min_value=0)) == [(-1,)]


def test_accepted_and_not_accepted_values(spark):
    df = spark.createDataFrame([("PASS",), ("fail",), ("fail",), (" FAIL ",), (None,)], "s string")
    assert _rows(checks.check_accepted_values(df, "s", ["PASS", "FAIL"])) == [(" FAIL ", 1), ("fail", 2)]
    assert _rows(checks.check_not_accepted_values(df, "s", ["fail", "x"])) == [("fail",)]
    assert checks.check_not_accepted_values(df, "s", ["Rome"]).count() == 0


def test_expression_is_true(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.25, 0.75), (None, 1.0)], "a double, b double")
    assert checks.check_expression_is_true(df, "a + b = 1").count() == 0
    assert checks.check_expression_is_true(df, "a + b = 2").count() == 2
    assert checks.check_expression_is_true(df, ">= 0.5", column="a").count() == 1


def test_not_empty_string(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, None), (4, "x")], "id bigint, s string")
    assert sorted(r.id for r in checks.check_not_empty_string(df, "s").collect()) == [1, 2]
    assert [r.id for r in checks.check_not_empty_string(df, "s", trim_whitespace=False).collect()] == [1]


def test_at_least_one(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), (None, None)], "g string, v bigint")
    assert _rows(checks.check_at_least_one(df, "v", by=["g"])) == [("b",), (None,)]
    assert checks.check_at_least_one(df, "v").count() == 0
    empty = spark.createDataFrame([], "g string, v bigint")
    assert checks.check_at_least_one(empty, "v").count() == 1


def test_not_constant(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", None), ("c", None)], "g string, v bigint"
    )
    assert _rows(checks.check_not_constant(df, "v", by=["g"])) == [("b",)]


def test_not_null_proportion_bounds(spark):
    df = spark.createDataFrame([(1, 1), (None, 2), (1, None), (None, 3)], "p5 bigint, p9 bigint")
    assert checks.check_not_null_proportion(df, "p5", 0.5).count() == 0
    assert checks.check_not_null_proportion(df, "p5", 0.51).count() == 1
    assert checks.check_not_null_proportion(df, "p9", 0.5, at_most=0.74).count() == 1


def test_unique_combination(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (None, None), (None, None)], "m bigint, p string")
    assert _rows(checks.check_unique_combination(df, ["m", "p"])) == [(1, "a"), (None, None)]


def test_recency(spark):
    as_of = dt.datetime(2025, 1, 2, 12, 0, tzinfo=dt.timezone.utc)
    yesterday_midnight = dt.datetime(2025, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", yesterday_midnight), ("b", None)], "g string, t timestamp")
    assert checks.check_recency(df, "t", "day", 1, as_of, by=["g"]).count() == 1
    assert checks.check_recency(df, "t", "day", 1, as_of, ignore_time_component=True, by=["g"]).count() == 0


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "id bigint")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    assert _rows(checks.check_relationships(child, "id", parent, "id")) == [(4,), (4,)]
    assert checks.check_relationships(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_equal_rowcount_and_fewer_rows(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g bigint")
    b = spark.createDataFrame([(1,), (2,), (3,), (None,), (None,)], "g bigint")
    assert _rows(checks.check_equal_rowcount(a, a, ["g"])) == []
    assert _rows(checks.check_equal_rowcount(a, b, ["g"])) == [(1, 2, 1, 1)]
    assert _rows(checks.check_equal_rowcount(a, b, ["g"], strict=True)) == [(1, 2, 1, 1), (3, 0, 1, 1), (None, 1, 2, 1)]
    fewer = checks.check_fewer_rows_than(a, b, ["g"])
    assert _rows(fewer) == [(1, 2, 1, 1), (2, 1, 1, 1)]
    three = spark.createDataFrame([(1,), (2,), (3,)], "g bigint")
    four = spark.createDataFrame([(1,), (2,), (3,), (4,)], "g bigint")
    assert checks.check_fewer_rows_than(three, four).count() == 0


def test_rowcount_under_dedupe_equals_two_table_check(spark):
    df = spark.createDataFrame([("f1", 1), ("f1", 1), ("f1", 2), ("f2", 1), (None, 1), (None, 1)], "f string, v bigint")
    one_scan = _rows(checks.check_rowcount_under_dedupe(df, ["f"]))
    assert one_scan == _rows(checks.check_equal_rowcount(df, df.distinct(), ["f"])) == [("f1", 3, 2, 1)]


def test_equality_with_precision(spark):
    a = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "id string, x double")
    b = spark.createDataFrame([("a", 1.0000001), ("b", 2.0), ("b", 2.0)], "id string, x double")
    assert checks.check_equality(a, b, precision=4).count() == 0
    diff = _rows(checks.check_equality(a, b, precision=8))
    assert [r[2] for r in diff] == ["a_minus_b", "b_minus_a"]
    with pytest.raises(ValueError):
        checks.check_equality(a, b, compare_columns=["id"], exclude_columns=["x"])


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v bigint")
    same = spark.createDataFrame([(2,), (None,), (1,), (2,)], "w bigint")
    other = spark.createDataFrame([(2,), (1,), (1,)], "w bigint")
    assert checks.check_cardinality_equality(a, "v", same, "w").count() == 0
    assert _rows(checks.check_cardinality_equality(a, "v", other, "w")) == [(1, 1), (1, 2), (2, 1), (2, 2), (None, 1)]


def test_sequential_values(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 4), ("a", 6), ("b", 1), ("b", 3), ("b", 3), ("c", 1)], "g string, v bigint"
    )
    assert checks.check_sequential_values(df.where("g = 'a'"), "v", interval=2, by=["g"]).count() == 0
    assert _rows(checks.check_sequential_values(df, "v", interval=1, by=["g"])) == [
        ("a", 4, 2), ("a", 6, 4), ("b", 3, 1), ("b", 3, 3),
    ]
    hours = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, h, tzinfo=dt.timezone.utc),) for h in (0, 1, 2)], "t timestamp"
    )
    assert checks.check_sequential_values(hours, "t", interval=1, datepart="hour").count() == 0


def test_mutually_exclusive_ranges_modes(spark):
    d = dt.date
    rows = [
        (1, d(2025, 1, 1), d(2025, 2, 1)),
        (1, d(2025, 2, 1), d(2025, 3, 1)),
        (1, d(2025, 3, 5), None),
        (2, d(2025, 1, 1), d(2025, 1, 10)),
        (2, d(2025, 1, 5), d(2025, 1, 20)),
        (3, d(2025, 1, 1), d(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k bigint, lo date, hi date")
    allowed = _rows(checks.check_mutually_exclusive_ranges(df, "lo", "hi", ["k"]))
    assert [(r[0], r[1]) for r in allowed] == [(1, d(2025, 3, 5)), (2, d(2025, 1, 1)), (3, d(2025, 1, 1))]
    zero_ok = checks.check_mutually_exclusive_ranges(df.where("k = 3"), "lo", "hi", ["k"], zero_length_range_allowed=True)
    assert zero_ok.count() == 0
    required = checks.check_mutually_exclusive_ranges(df.where("k = 1 and hi is not null"), "lo", "hi", ["k"], gaps="required")
    assert required.count() == 1
    not_allowed = checks.check_mutually_exclusive_ranges(df.where("k = 1 and hi is not null"), "lo", "hi", ["k"], gaps="not_allowed")
    assert not_allowed.count() == 0


def test_run_checks_flags_and_thresholds(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 1.5), (None, None)], "id bigint, rate double")
    suite = [
        Check("not_null_id", row_predicate=F.col("id").isNull()),
        Check("unique_id", offending=lambda d: checks.check_unique(d, "id")),
        Check("rate_range", row_predicate=(F.col("rate") < 0) | (F.col("rate") > 1), warn_if="> 5"),
        Check("positive_only", row_predicate=F.col("rate") <= 0, where="id is not null"),
    ]
    out = [tuple(r) for r in run_checks(df, suite).collect()]
    assert out == [
        ("not_null_id", 1, True, True),
        ("unique_id", 1, True, True),
        ("rate_range", 1, False, True),
        ("positive_only", 0, False, False),
    ]


def test_sequential_dates_by_day(spark):
    days = [(dt.date(2025, 1, d),) for d in (1, 2, 3, 5, 5)]
    df = spark.createDataFrame(days, "d date")
    bad = sorted(tuple(r) for r in checks.check_sequential_values(df, "d", interval=1, datepart="day").collect())
    assert [r[0] for r in bad] == [dt.date(2025, 1, 5), dt.date(2025, 1, 5)]


def test_run_checks_with_scored_two_table_checks(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "g bigint, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "w")], "g bigint, v string")
    suite = [
        Check("rowcount", offending=lambda d: checks.check_equal_rowcount(d, b, ["g"]), score=F.sum("diff_count")),
        Check("equality", offending=lambda d: checks.check_equality(d, b), score=checks.equality_score()),
    ]
    out = {r.check_name: r.failures for r in run_checks(a, suite).collect()}
    # Groups 1 and 2 differ by one row each; group 3 exists on one side only and is not compared.
    assert out["rowcount"] == 2
    # Distinct rows (3, z) and (2, w) are each on one side only, one per side: score 2 + 0.
    assert out["equality"] == 2
    lopsided = checks.check_equality(a, b.where("v <> 'w'"))
    assert lopsided.agg(checks.equality_score()).first()[0] == 2


def test_rowcount_under_dedupe_shuffles_no_whole_rows(spark):
    df = spark.createDataFrame([("f", "a", None), ("f", "a", None), ("f", None, "a"), ("g", "a", "a"), (None, "a", "a"), (None, "a", "a")], "file string, wide string, text string")
    found = checks.check_rowcount_under_dedupe(df, ["file"])
    assert _rows(found) == [("f", 3, 2, 1)]
    keys = re.findall(r"hashpartitioning\(.*", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("wide#" in k for k in keys)
