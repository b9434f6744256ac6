"""Properties that must hold for any input, checked on generated tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlet.operators import checks, ordered

OUTCOMES = st.sampled_from(["yes", "no", "YES", " yes", "", None, "t", "si"])
AGES = st.one_of(st.none(), st.integers(min_value=-5, max_value=120))
CLIENTS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
CONTACTS = st.lists(st.tuples(CLIENTS, AGES, OUTCOMES), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(CLIENTS, st.integers(0, 3)), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_row_ids_dense_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(parts)
    ordered_ids = [r.rid for r in ordered.assign_row_ids(df, ["k", "v"], name="rid", num_partitions=parts).collect()]
    storage_ids = [r.rid for r in ordered.assign_row_ids(df, name="rid").collect()]
    assert sorted(ordered_ids) == sorted(storage_ids) == list(range(1, len(rows) + 1))


@SETTINGS
@given(rows=st.lists(st.tuples(CLIENTS, st.integers(0, 3), st.sampled_from(["a", "b"])), min_size=0, max_size=40))
def test_deduplicate_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v bigint, e string")
    once = ordered.deduplicate(df, ["k"], ["v desc"])
    twice = ordered.deduplicate(once, ["k"], ["v desc"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({k for k, _, _ in rows})


@SETTINGS
@given(a=st.lists(st.tuples(CLIENTS, st.integers(0, 2)), max_size=25), b=st.lists(st.tuples(CLIENTS, st.integers(0, 2)), max_size=25))
def test_equality_matches_brute_force(spark, a, b):
    da = spark.createDataFrame(a, "k bigint, v bigint")
    db = spark.createDataFrame(b, "k bigint, v bigint")
    got = Counter(tuple(r) for r in checks.check_equality(da, db).collect())
    expected = Counter([(*r, "a_minus_b") for r in set(a) - set(b)] + [(*r, "b_minus_a") for r in set(b) - set(a)])
    assert got == expected
    freq_a, freq_b = Counter(k for k, _ in a), Counter(k for k, _ in b)
    pairs_a, pairs_b = set(freq_a.items()), set(freq_b.items())
    card = Counter(tuple(r) for r in checks.check_cardinality_equality(da, "k", db, "k").collect())
    assert card == Counter(list(pairs_a - pairs_b) + list(pairs_b - pairs_a))


URL_PIECES = st.sampled_from(
    ["https://", "http://", "android-app://", "Host.COM", ":8080", "/", "?", "&", "cid=", "xcid=", "7", "a", "#f", "%20", "é", "="]
)
URLS = st.lists(URL_PIECES, min_size=0, max_size=12).map("".join)


def _host_rule(url: str) -> str:
    for scheme in ("android-app://", "http://", "https://"):
        url = url.replace(scheme, "")
    return url.split("/", 1)[0].split("?", 1)[0]


def _path_rule(url: str) -> str:
    for scheme in ("http://", "https://"):
        url = url.replace(scheme, "")
    if "/" in url:
        rest = url.split("/", 1)[1]
    elif "?" in url:
        rest = url[url.index("?"):]
    else:
        rest = url
    return rest.split("?", 1)[0]


def _parameter_rule(url: str, name: str):
    parts = url.split(f"{name}=")
    value = parts[1].split("&", 1)[0] if len(parts) > 1 else ""
    return value or None


@SETTINGS
@given(urls=st.lists(URLS, min_size=1, max_size=30))
def test_url_rules_match_plain_python(spark, urls):
    from martlet.functions import columns as fn

    df = spark.createDataFrame([(u,) for u in urls], "u string")
    out = df.select("u", fn.url_host("u").alias("h"), fn.url_path("u").alias("p"), fn.url_parameter("u", "cid").alias("c"))
    for r in out.collect():
        assert r.h == _host_rule(r.u), r.u
        assert r.p == _path_rule(r.u), r.u
        assert r.c == _parameter_rule(r.u, "cid"), r.u
