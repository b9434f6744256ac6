"""Reshaping operators, series and catalog scans on small inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from martlet.operators import reshape
from martlet.sources import series


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "`emp.var.rate` bigint, ` Source File` double, y string")
    assert reshape.normalize_column_names(df).columns == ["emp_var_rate", "source_file", "y"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` bigint, `A_B` bigint")
    with pytest.raises(ValueError):
        reshape.normalize_column_names(clash)


def test_select_star(spark):
    df = spark.createDataFrame([("a", "b", "c")], "field_1 string, field_2 string, field_3 string")
    assert reshape.select_star(df, exclude=["FIELD_3"]).columns == ["field_1", "field_2"]
    assert reshape.select_star(df, prefix="t_", suffix="_x").columns == ["t_field_1_x", "t_field_2_x", "t_field_3_x"]
    assert reshape.select_star(df, exclude=["field_1", "field_2", "field_3"]).columns == []


def test_blank_to_null(spark):
    df = spark.createDataFrame([("", " ", 0), ("a", "", None)], "f1 string, f2 string, f3 bigint")
    assert [tuple(r) for r in reshape.blank_to_null(df).collect()] == [(None, " ", 0), ("a", None, None)]


def test_pivot_fills_zero_and_slugifies(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", "blue's")], "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue", "blue's"], use_slugify=True)
    assert out.columns == ["size", "red", "blue", "blues"]
    rows = {r["size"]: (r["red"], r["blue"], r["blues"]) for r in out.collect()}
    assert rows == {"S": (1, 1, 0), "M": (1, 0, 1)}
    assert reshape.slugify("1st Place-winner!") == "_1st_place_winner"


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "open", True), (2, None, None, False), (3, dt.date(2025, 2, 1), "x", None)],
        "customer_id bigint, created_at date, status string, is_updated boolean",
    )
    out = reshape.unpivot(df, exclude=["CUSTOMER_ID"], remove=["STATUS"])
    rows = sorted((tuple(r) for r in out.collect()), key=str)
    assert len(rows) == 6
    assert (1, "created_at", "2025-01-01") in rows and (1, "is_updated", "true") in rows
    assert (2, "created_at", None) in rows and (3, "is_updated", None) in rows


def test_union_relations(spark):
    a = spark.createDataFrame([(1, "drew", "pi")], "id bigint, name string, favorite_number string")
    b = spark.createDataFrame([(2, "green", 7)], "id bigint, favorite_color string, FAVORITE_NUMBER bigint")
    out = reshape.union_relations({"a": a, "b": b})
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "drew", "pi", None), ("b", 2, None, "7", "green")]
    only = reshape.union_relations([a, b], include=["ID"], source_column_name=None)
    assert only.columns == ["id"]
    assert reshape.union_relations([a, b], where="id > 1").count() == 1
    with pytest.raises(ValueError):
        reshape.union_relations([a, b], include=["id"], exclude=["name"])


def test_column_values(spark):
    df = spark.createDataFrame([("b", "left"), ("a", "left"), ("b", "right"), (None, "left"), ("c", "left")],
                               "field string, condition string")
    assert [tuple(r) for r in reshape.column_values(df, "field").collect()] == [
        ("b", 2), (None, 1), ("a", 1), ("c", 1)
    ]
    left = reshape.column_values(df, "field", order_by="value", where="condition = 'left'")
    assert [r.value for r in left.collect()] == [None, "a", "b", "c"]
    assert reshape.column_values(df, "field", max_records=1).count() == 1


def test_generate_series(spark):
    assert [r[0] for r in series.generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        series.generate_series(spark, 0)


def test_date_spine(spark):
    days = [r[0] for r in series.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()]
    assert days == [dt.date(2018, 1, d) for d in range(1, 10)]
    months = [r[0] for r in series.date_spine(spark, "month", dt.date(2025, 1, 31), dt.date(2025, 4, 1)).collect()]
    assert months == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]
    assert series.intervals_between(dt.date(2025, 1, 31), dt.date(2025, 3, 1), "month") == 2
    with pytest.raises(ValueError):
        series.date_spine(spark, "day", dt.date(2018, 1, 10), dt.date(2018, 1, 10))


def test_union_column_override_and_filter_on_dropped_column(spark):
    a = spark.createDataFrame([(1, "3.5"), (2, None)], "id bigint, score string")
    b = spark.createDataFrame([(3, 7)], "id bigint, score bigint")
    out = reshape.union_relations([a, b], column_override={"SCORE": "double"}, source_column_name=None)
    assert dict(out.dtypes)["score"] == "double"
    assert sorted((r.id, r.score) for r in out.collect()) == [(1, 3.5), (2, None), (3, 7.0)]
    kept = reshape.union_relations({"a": a, "b": b}, exclude=["score"], where="score is not null")
    assert kept.columns == ["_source_relation", "id"] and kept.count() == 2
    malformed = spark.createDataFrame([(4, "x")], "id bigint, score string")
    with pytest.raises(Exception):
        reshape.union_relations([malformed, b], column_override={"score": "double"}).collect()


def test_pivot_other_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 3)], "g string, v bigint")
    out = {r.g: r for r in reshape.pivot(df, ["g"], "v", [2], agg="max", cmp=">", then_value=10, else_value=-1, prefix="over_").collect()}
    assert out["a"]["over_2"] == 10 and out["b"]["over_2"] == 10
    counted = {r.g: r["1"] for r in reshape.pivot(df, ["g"], "v", [1], agg="sum").collect()}
    assert counted == {"a": 1, "b": 0}


def test_pivot_over_distinct_values(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x")], "k string, v string")
    assert tuple(reshape.pivot(df, ["k"], "v", ["x"], agg="sum", distinct=True).first()) == ("a", 1)
    assert tuple(reshape.pivot(df, ["k"], "v", ["x"], agg="avg", distinct=True).first()) == ("a", 1.0)


def test_select_distinct_rows_compares_all_columns_and_shuffles_the_chosen_ones(spark):
    nan = float("nan")
    rows = [
        (1, "a", None, 0.0), (1, "a", None, -0.0), (1, None, "a", 0.0), (1, "", "a", 0.0), (1, None, None, nan),
        (1, None, None, nan), (1, None, None, None), (2, "a", "b", 1.0), (2, "a", "b", 1.0), (2, "ab", "", 1.0), (None, "a", "b", 1.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, wide string, text string, number double")
    got = reshape.select_distinct_rows(df, "id")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.distinct().select("id").collect()))
    keys = re.findall(r"hashpartitioning\(.*", got._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("wide#" in k for k in keys)
