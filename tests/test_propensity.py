"""Scored calls: ranking and calibration on later calls, and nothing learned from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from martlet.functions.columns import conversion_flag
from martlet.plans.propensity import CUTOFF, propensity
from martlet.sources.tables import CONTACT_RAW_SCHEMA, read_table


def test_later_calls_are_ranked_and_calibrated(spark, sf001):
    calls = read_table(spark, sf001, "contact_raw")
    # Each later call's outcome travels in its client reference.
    later = F.col("contacted_at") >= F.lit(CUTOFF)
    marked = calls.withColumn("client_ref", F.when(later, conversion_flag("y")).otherwise(F.col("client_ref")))
    scored = propensity(marked).toPandas()
    assert len(scored) == calls.where(later).count()
    assert scored["probability"].between(0, 1).all()
    won = scored["client_ref"] == 1
    ranks = scored["probability"].rank()
    better = (ranks[won].sum() - won.sum() * (won.sum() + 1) / 2) / (won.sum() * (~won).sum())
    assert better > 0.55
    assert abs(scored["probability"].mean() - won.mean()) < won.mean() / 4


def test_outcome_and_duration_of_later_calls_do_not_matter(spark, odd):
    calls = read_table(spark, odd, "contact_raw")
    later = F.col("contacted_at") >= F.lit(CUTOFF)
    changed = calls.withColumn("y", F.when(later, "yes").otherwise(F.col("y"))).withColumn(
        "duration", F.when(later, 7).otherwise(F.col("duration"))
    )
    first, second = (sorted(map(tuple, propensity(c).collect()), key=str) for c in (calls, changed))
    assert len(first) == calls.where(later).count()
    for a, b in zip(first, second):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9


def test_calls_are_scored_after_a_job_that_observed_metrics(spark, odd):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    calls = read_table(spark, odd, "contact_raw")
    scored = propensity(calls).collect()
    assert len(scored) == calls.where(F.col("contacted_at") >= F.lit(CUTOFF)).count()
    assert all(0 <= row["probability"] <= 1 for row in scored)


def test_without_both_outcomes_all_calls_are_alike(spark):
    def call(line: int, month: int, y: str | None):
        values = {"source_line": line, "contacted_at": dt.datetime(2025, month, 15), "y": y}
        return tuple(values.get(name) for name in CONTACT_RAW_SCHEMA.names)

    rows = [call(1, 4, "no"), call(2, 5, None), call(3, 11, None), call(3, 11, None)]
    calls = spark.createDataFrame(rows, CONTACT_RAW_SCHEMA)
    assert [r["probability"] for r in propensity(calls).collect()] == [0.25, 0.25]
    assert [r["probability"] for r in propensity(calls.where("source_line = 3")).collect()] == [0.5, 0.5]
    assert propensity(calls.limit(0)).count() == 0
