"""Order-dependent operators against brute force, with a hot key and repeated rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martlet.operators import checks, ordered


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if i % 3 == 0 else rng.randint(1, 60)   # key 0 holds a third of the rows
        rows.append((key, rng.randint(0, 40)))
    rows += rows[:200]                                   # repeated rows
    rows.append((None, 5))
    rows.append((None, 5))
    return rows


def test_assign_row_ids_dense_and_ordered(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    out = ordered.assign_row_ids(df, ["k", "v"], name="rid", num_partitions=7).collect()
    assert sorted(r.rid for r in out) == list(range(1, len(rows) + 1))
    by_id = [(r.k, r.v) for r in sorted(out, key=lambda r: r.rid)]
    expected = sorted(rows, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert by_id == expected


def test_assign_row_ids_without_order(spark):
    df = spark.createDataFrame(_skewed_rows(), "k bigint, v bigint").repartition(5)
    ids = [r.rid for r in ordered.assign_row_ids(df, name="rid").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_previous_and_next_match_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    prev = ordered.with_neighbour(df, ["k"], ["v"], ["v"], "previous", num_partitions=9).collect()
    nxt = ordered.with_neighbour(df, ["k"], ["v"], ["v"], "next", num_partitions=9, last_flag="last").collect()

    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    expected_prev, expected_next = [], []
    for k, vs in groups.items():
        vs.sort()
        for i, v in enumerate(vs):
            expected_prev.append((k, v, vs[i - 1] if i > 0 else None))
            expected_next.append((k, v, vs[i + 1] if i + 1 < len(vs) else None, i + 1 == len(vs)))

    def key(t):
        return [(x is None, x if x is not None else 0) for x in t]

    assert sorted([(r.k, r.v, r.previous_v) for r in prev], key=key) == sorted(expected_prev, key=key)
    assert sorted([(r.k, r.v, r.next_v, r.last) for r in nxt], key=key) == sorted(expected_next, key=key)


def test_neighbour_window_is_per_range_not_single_partition(spark):
    df = spark.createDataFrame(_skewed_rows(500), "k bigint, v bigint")
    plan = ordered.with_neighbour(df, ["k"], ["v"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__pid" in plan


def test_latest_per_key_and_deduplicate(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x"), (None, 1, "n"), (None, 4, "m")]
    df = spark.createDataFrame(rows, "user_id bigint, version bigint, event string")
    latest = sorted((tuple(r) for r in ordered.latest_per_key(df, ["user_id"], "version").collect()), key=str)
    assert latest == sorted([(1, 3, "c"), (2, 5, "x"), (None, 4, "m")], key=str)
    first = ordered.deduplicate(df, ["user_id"], ["version asc"])
    assert sorted((tuple(r) for r in first.collect()), key=str) == sorted([(1, 1, "a"), (2, 5, "x"), (None, 1, "n")], key=str)
    mixed = ordered.deduplicate(df, ["user_id"], ["version desc", "event asc"])
    assert mixed.count() == 3
    again = ordered.deduplicate(first, ["user_id"], ["version asc"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)


def test_sequential_check_with_hot_term(spark):
    rows = [(1, v) for v in range(1, 2001)] + [(1, 500), (1, 2003), (2, 1), (2, 2)]
    df = spark.createDataFrame(rows, "term_id bigint, version bigint")
    bad = sorted(tuple(r) for r in checks.check_sequential_values(df, "version", by=["term_id"]).collect())
    assert bad == [(1, 500, 500), (1, 2003, 2000)]
    assert df.select(F.lit(1)).count() == len(rows)


def test_next_match_time_with_hot_key_across_ranges(spark):
    import datetime as dt

    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    events = [(i, 0 if i % 2 else rng.randint(1, 5), base + dt.timedelta(hours=rng.randint(0, 500))) for i in range(600)]
    events.append((999, None, base))
    matches = [(0 if j % 3 else rng.randint(1, 6), base + dt.timedelta(hours=rng.randint(0, 520))) for j in range(300)]
    matches.append((None, base))
    ev = spark.createDataFrame(events, "id bigint, k bigint, t timestamp")
    mt = spark.createDataFrame(matches, "k bigint, t timestamp")
    got = {r.id: r.nxt for r in ordered.next_match_time(ev, mt, "k", "t", name="nxt", num_partitions=13).collect()}

    def utc(x):
        return x.replace(tzinfo=None)

    for i, k, t in events:
        later = [m for mk, m in matches if k is not None and mk == k and m >= t]
        expected = utc(min(later)) if later else None
        if k is None:
            assert i not in got
        else:
            assert (got[i] is None and expected is None) or utc(got[i].replace(tzinfo=None)) == expected, (i, k, t)


def test_ordered_operators_on_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint, v bigint")
    assert ordered.assign_row_ids(empty, ["k"], name="rid").count() == 0
    assert ordered.assign_row_ids(empty, name="rid").count() == 0
    assert ordered.with_neighbour(empty, ["k"], ["v"], ["v"]).count() == 0
    assert checks.check_sequential_values(empty, "v", by=["k"]).count() == 0


def test_ungrouped_ranges(spark):
    import datetime as dt

    rows = [(dt.date(2025, 1, 1), dt.date(2025, 1, 5)), (dt.date(2025, 1, 5), dt.date(2025, 1, 9)),
            (dt.date(2025, 1, 8), dt.date(2025, 1, 20))]
    df = spark.createDataFrame(rows, "lo date, hi date")
    bad = [tuple(r) for r in checks.check_mutually_exclusive_ranges(df, "lo", "hi").collect()]
    assert [(r[0], r[1], r[2]) for r in bad] == [(dt.date(2025, 1, 5), dt.date(2025, 1, 9), dt.date(2025, 1, 8))]


def test_row_ids_without_order_survive_other_scan_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).coalesce(3).write.parquet(path)
    numbered = ordered.assign_row_ids(spark.read.parquet(path), name="rid")
    spark.conf.set("spark.sql.files.minPartitionNum", "13")
    try:
        found = numbered.agg(F.count("rid"), F.count_distinct("rid"), F.min("rid"), F.max("rid")).first()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tuple(found) == (20_000, 20_000, 1, 20_000)
