"""Column expressions on small hand-built rows, including NULLs and edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlet.functions import columns as fn


def _values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_conversion_flag_spellings(spark):
    data = [("YES",), ("y",), ("1",), ("True",), ("t",), ("no",), (" yes",), ("",), (None,), ("si",)]
    assert _values(spark, data, "y string", fn.conversion_flag("y")) == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_age_segment_boundaries(spark):
    data = [(29,), (30,), (50,), (51,), (None,), (-1,), (0,), (999,)]
    out = _values(spark, data, "age bigint", fn.age_segment("age"))
    assert out == ["young", "adult", "adult", "senior", "senior", "young", "young", "senior"]


def test_surrogate_key_known_hashes(spark):
    data = [("a", "b", "c"), ("a", None, "c")]
    out = _values(spark, data, "c1 string, c2 string, c3 string", fn.surrogate_key(["c1", "c2", "c3"]))
    assert out == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_surrogate_key_nulls_as_empty(spark):
    import hashlib

    out = _values(spark, [("f", 3, None)], "a string, b bigint, c bigint", fn.surrogate_key(["a", "b", "c"], True))
    assert out == [hashlib.md5(b"f-3-").hexdigest()]


def test_safe_divide(spark):
    data = [(6, 0), (10, 5), (0, 5), (None, 5), (5, None)]
    assert _values(spark, data, "n bigint, d bigint", fn.safe_divide("n", "d")) == [None, 2.0, 0.0, None, None]
    assert _values(spark, [(1.0, 0.0), (1.0, -0.0)], "n double, d double", fn.safe_divide("n", "d")) == [None, None]


def test_safe_add_and_subtract(spark):
    data = [(None, None, 2), (None, None, None), (1, 2, 3)]
    schema = "a bigint, b bigint, c bigint"
    assert _values(spark, data, schema, fn.safe_add(["a", "b", "c"])) == [2, 0, 6]
    assert _values(spark, data, schema, fn.safe_subtract(["a", "b", "c"])) == [-2, 0, -4]


def test_width_bucket_documented_edges(spark):
    data = [(190000.0,), (399999.99,), (400000.0,), (610000.0,), (600000.0,), (200000.0,), (None,)]
    out = _values(spark, data, "v double", fn.width_bucket("v", 200000.0, 600000.0, 4))
    assert out == [0, 2, 3, 5, 5, 1, None]


def test_width_bucket_duration_edges(spark):
    data = [(-5,), (0,), (299,), (300,), (3599,), (3600,)]
    assert _values(spark, data, "d bigint", fn.width_bucket("d", 0, 3600, 12)) == [0, 1, 1, 2, 12, 13]


def test_haversine(spark):
    data = [(48.864716, 2.349014, 52.379189, 4.899431)]
    schema = "a double, b double, c double, d double"
    km = _values(spark, data, schema, fn.haversine_distance("a", "b", "c", "d", unit="km"))[0]
    mi = _values(spark, data, schema, fn.haversine_distance("a", "b", "c", "d"))[0]
    assert round(km) == 430 and round(mi) == 267
    assert _values(spark, [(None, 1.0, 2.0, 3.0)], schema, fn.haversine_distance("a", "b", "c", "d")) == [None]


def test_url_host(spark):
    urls = [
        "https://www.Example.com:8080/a/b?x=1",
        "example.com/path",
        "android-app://com.example.app/x",
        "http://host?utm_source=a",
        "https://h#x",
        "host",
    ]
    out = _values(spark, [(u,) for u in urls], "u string", fn.url_host("u"))
    assert out == ["www.Example.com:8080", "example.com", "com.example.app", "host", "h#x", "host"]


def test_url_path(spark):
    urls = ["http://host/a/b/?q", "host/", "host?q", "host", "android-app://x/y", "https://h/p%20q#f"]
    out = _values(spark, [(u,) for u in urls], "u string", fn.url_path("u"))
    assert out == ["a/b/", "", "", "host", "/x/y", "p%20q#f"]


def test_url_parameter(spark):
    urls = [
        "https://h/p?cid=5&x=1",
        "https://h/p?x=1&cid=7",
        "https://h/p?x=1",
        "https://h/p?xcid=7",
        "https://h/p?cid=",
        "https://h/p?cid=5#f",
        None,
    ]
    out = _values(spark, [(u,) for u in urls], "u string", fn.url_parameter("u", "cid"))
    assert out == ["5", "7", None, "7", None, "5#f", None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(fn.utc_date("t")).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_instant_literal(spark):
    value = spark.range(1).select(F.unix_micros(fn.instant("2025-12-29 00:00:00"))).first()[0]
    assert value == 1766966400000000
