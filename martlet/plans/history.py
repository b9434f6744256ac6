"""The history of the KPI mart: how each segment converted as of every load date.

A client's conversion rate changes only on dates with contacts of that client.
The mean rate of a segment on a date is therefore the sum of all changes up to
then, divided by the clients seen so far, and no date's mart has to be built.

The history continues from the maintained mart and its counts per export date
(see ``plans.incremental``).  A date that is new or has grown is found by
comparison with what the history was made from.  From the first such date on
the changes are computed anew, starting from the mart less these dates'
counts, and earlier dates stay as they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.plans import incremental
from martlet.sources import sinks
from martlet.sources.merge_store import Commit

SEGMENTS = ("young", "adult", "senior")
TOTALS = ("rates", "clients", "total_successful_contacts", "total_contacts")


def _load_dates(spark: SparkSession, commit: Commit) -> list[tuple[str, str, int]]:
    """Each merged batch with its load date and contacts; batches without a valid date count from the first one on."""
    rows = [(name, batch.source_rows) for name, batch in commit.batches.items()]
    dated = spark.createDataFrame(rows, "batch string, source_rows long").withColumn("day", F.expr("try_cast(batch AS DATE)"))
    found = [(r["batch"], r["day"] and r["day"].isoformat(), r["source_rows"]) for r in dated.collect()]
    first = min((day for _, day, _ in found if day), default=None)
    return [(name, day or first, n) for name, day, n in found if day or first]


def rate_changes(counts: DataFrame, mart: DataFrame) -> DataFrame:
    """What each date of ``counts`` adds to a segment's totals.

    ``counts`` has contacts per ``load_date``, client and segment, and ``mart``
    those of all dates.  A client has at most one row per date here, so its
    window is small even if it has a large part of all contacts.
    """
    keys = ["customer_id", "customer_segment"]
    won, all_ = "successful_contacts_count", "total_contacts"
    before = F.lit(None).cast("date").alias("load_date")
    steps = (
        counts.select("load_date", *keys, won, all_)
        .union(mart.select(before, *keys, won, all_))
        .union(counts.select(before, *keys, -F.col(won), -F.col(all_)))
        .groupBy("load_date", *keys).agg(F.sum(won).alias("won"), F.sum(all_).alias("all"))
    )
    so_far = Window.partitionBy(*keys).orderBy(F.col("load_date").asc_nulls_first())
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    rated = steps.withColumn("rate", F.try_divide(F.sum("won").over(running), F.sum("all").over(running)))
    changed = rated.withColumn("old", F.lag("rate").over(so_far)).where("load_date is not null")
    return changed.groupBy("load_date", "customer_segment").agg(
        F.sum(F.col("rate") - F.coalesce("old", F.lit(0.0))).alias("rates"),
        F.count_if(F.col("old").isNull()).alias("clients"),
        F.sum("won").alias("total_successful_contacts"), F.sum("all").alias("total_contacts"),
    )


def _running_totals(changes: DataFrame, dates: DataFrame, start: DataFrame | None) -> DataFrame:
    """Totals per date and segment, also on dates without a change; a few rows per date."""
    grid = dates.select("load_date", "source_rows", F.explode(F.array(*map(F.lit, SEGMENTS))).alias("customer_segment"))
    rows = grid.join(changes, ["load_date", "customer_segment"], "left")
    if start is not None:
        rows = rows.unionByName(start.withColumn("load_date", F.lit(None).cast("date")))
    by_date = Window.partitionBy("customer_segment").orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(F.coalesce(name, F.lit(0))).over(by_date).alias(name) for name in TOTALS]
    return rows.select("load_date", "customer_segment", "source_rows", *totals).where("load_date is not null")


def _reported(history: DataFrame) -> DataFrame:
    won, all_ = F.col("total_successful_contacts"), F.col("total_contacts")
    mean: Column = F.col("rates") / F.col("clients")
    return history.where("clients > 0").select(
        "load_date", "customer_segment", mean.alias("avg_conversion_rate"), won.alias("total_successful_contacts"),
        all_.alias("total_contacts"), F.try_divide(won, all_).cast("double").alias("overall_conversion_rate"),
    )


def update_kpi_history(raw: DataFrame, folder: str) -> DataFrame:
    """Bring the maintained mart in ``folder`` and its history up to date with ``raw``; return the history.

    One row per load date and segment of the mart as of that date: its mean
    customer rate, summed contacts and successes, and their ratio.  Without a
    change since the last run the stored history is returned.
    """
    spark = raw.sparkSession
    commit = incremental.merge_customer_kpis(raw, folder)
    batches = _load_dates(spark, commit)
    rows_on: dict[str, int] = {}
    for _, day, n in batches:
        rows_on[day] = rows_on.get(day, 0) + n
    path = sinks.current_version(spark, folder, "history")
    stored = spark.read.parquet(path) if path else None
    known = {r["load_date"].isoformat(): r["source_rows"] for r in stored.select("load_date", "source_rows").distinct().collect()} if path else {}
    changed = [day for day in {*rows_on, *known} if rows_on.get(day) != known.get(day)]
    if changed:
        first = min(changed)
        named = spark.createDataFrame([(name, day) for name, day, _ in batches if day >= first], "batch string, day string")
        since = {name: commit.batches[name] for name, day, _ in batches if day >= first}
        counts = incremental.date_counts(spark, folder, since).join(F.broadcast(named), "batch")  # a row per date
        counts = counts.withColumn("load_date", F.col("day").cast("date"))
        changes = rate_changes(counts, incremental.kpi_store(spark, folder).read(commit))
        dates = spark.createDataFrame([(day, n) for day, n in rows_on.items() if day >= first], "day string, source_rows long")
        dates = dates.select(F.col("day").cast("date").alias("load_date"), "source_rows")
        kept = stored.where(F.col("load_date") < first) if stored is not None else None
        last = max((day for day in known if day < first), default=None)
        start = kept.where(F.col("load_date") == last).drop("load_date") if last else None
        totals = _running_totals(changes, dates, start)
        path = sinks.write_version(kept.unionByName(totals) if last else totals, folder, "history").path
    if path is None:
        raise ValueError("no contact has a load date")
    return _reported(spark.read.parquet(path))


# The same history in SQL (DuckDB dialect), with the mart of every date built anew.
KPI_HISTORY_SQL = """
WITH c AS (SELECT client_ref, converted, customer_segment, COALESCE(load_date, MIN(load_date) OVER ()) AS load_date FROM (
       SELECT client_ref, CAST(COALESCE(lower(y) IN ('yes', 'y', '1', 'true', 't'), FALSE) AS BIGINT) AS converted,
              CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END AS customer_segment,
              TRY_CAST(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS load_date
       FROM contact_raw)),
daily AS (SELECT load_date, client_ref, customer_segment, SUM(converted) AS won, COUNT(*) AS contacts FROM c GROUP BY ALL),
marts AS (SELECT d.load_date, client_ref, customer_segment, SUM(won) AS won, SUM(contacts) AS contacts
          FROM (SELECT DISTINCT load_date FROM c) d JOIN daily ON daily.load_date <= d.load_date GROUP BY ALL)
SELECT load_date, customer_segment, AVG(won / contacts) AS avg_conversion_rate,
       CAST(SUM(won) AS BIGINT) AS total_successful_contacts, CAST(SUM(contacts) AS BIGINT) AS total_contacts,
       SUM(won) / SUM(contacts) AS overall_conversion_rate
FROM marts GROUP BY ALL
"""
