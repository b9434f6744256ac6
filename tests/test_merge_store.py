"""The merge store: untouched buckets, replays, failed merges; the staging view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.plans import contact_jobs, incremental, mart
from martlet.sources.merge_store import Batch, MergeStore, newest
from tests.conftest import assert_same_rows, rows_of


def test_a_small_merge_leaves_other_buckets_alone(spark, tmp_path):
    store = MergeStore(spark, str(tmp_path), ["k"], buckets=8)
    first = store.merge(spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")), newest, {"a": Batch(1000)})
    changes = spark.createDataFrame([(5, "new"), (None, "null key"), (2000, "added")], "k long, v string")
    second = MergeStore(spark, str(tmp_path), ["k"], buckets=4).merge(changes, newest, {"b": Batch(3)})
    assert len(first.files) == 8 and second.buckets == 8
    same = [b for b in first.files if first.files[b] == second.files[b]]
    assert 5 <= len(same) < 8
    rows = {r.k: r.v for r in store.read().collect()}
    assert len(rows) == 1002 and rows[5] == "new" and rows[None] == "null key" and rows[6] == "old"
    assert {r.v for r in store.read(first).collect()} == {"old"}
    assert store.current().batches == {"a": Batch(1000), "b": Batch(3)}


def test_a_failed_merge_changes_nothing(spark, tmp_path):
    store = MergeStore(spark, str(tmp_path), ["k"], buckets=2)
    with pytest.raises(ValueError, match="nothing was merged"):
        store.read()
    store.merge(spark.createDataFrame([(1, 1)], "k long, v long"), newest, {"a": Batch(1)})

    def broken(rows, by):
        return newest(rows, by).withColumn("v", F.raise_error(F.lit("no disk")).cast("long"))

    with pytest.raises(Exception, match="no disk"):
        store.merge(spark.createDataFrame([(1, 2)], "k long, v long"), broken, {"b": Batch(1)})
    assert [tuple(r) for r in store.read().collect()] == [(1, 1)] and list(store.current().batches) == ["a"]


def test_a_corrected_contact_moves_to_its_new_segment(spark, tmp_path):
    """A date that grows while one of its contacts got another age."""
    columns = "source_file string, client_ref long, age long, y string"
    day = "d/2025-05-01/a.csv"
    incremental.upsert_customer_kpis(spark.createDataFrame([(day, 1, 20, "yes"), ("x", 2, 40, "no")], columns), str(tmp_path))
    now = spark.createDataFrame([(day, 1, 40, "yes"), (day, 1, 40, "no"), ("x", 2, 40, "no")], columns)
    got = incremental.upsert_customer_kpis(now, str(tmp_path))
    assert_same_rows(rows_of(got), rows_of(mart.build_customer_kpis(now)))
    replay = incremental.merge_customer_kpis(now, str(tmp_path))
    assert replay.number == 2


def test_staging_view_shows_contacts_that_arrive_later(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/contact_raw.parquet")
    raw.limit(100).write.parquet(str(tmp_path / "contact_raw.parquet"))
    assert contact_jobs.stage_contacts(spark, str(tmp_path)).count() == 100
    raw.limit(50).write.mode("append").parquet(str(tmp_path / "contact_raw.parquet"))
    view = spark.table(contact_jobs.STAGING_VIEW)
    assert view.count() == 150
    stored = spark.read.parquet(str(tmp_path / "contact_raw.parquet"))
    expected = mart.stage_contacts(stored)
    assert view.dtypes == expected.dtypes
    assert_same_rows(rows_of(view), rows_of(expected))
