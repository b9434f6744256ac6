"""Incremental maintenance of stored tables from arriving batches.

Batches are merged into a stored table (see ``sources.merge_store``) when they
are new or have grown since.  For the KPI mart each export date's counts per
customer are kept beside it: a date that gets another file is merged by the
difference between its counts now and then, so late rows count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import age_segment, conversion_flag, utc_date
from martlet.operators.ordered import latest_per_key
from martlet.plans import mart
from martlet.sources.merge_store import NEW, Batch, Commit, MergeStore

EXPORT_DATE_PATTERN = r"/(\d{4}-\d{2}-\d{2})/"


def export_date(source_file: str = "source_file") -> Column:
    """The delivery date in an export path such as ``dialer-03/2025-05-01/contacts_00002.csv``."""
    return F.regexp_extract(F.col(source_file), EXPORT_DATE_PATTERN, 1)


def grown_batches(source: DataFrame, batch: Column, merged: Commit) -> dict[str, int]:
    """Source rows of each batch that is new or has more rows than were merged before.

    ``batch`` computes a batch id per row (NULL is read as ``''``).
    ``source`` must hold all rows of a batch that it holds at all; one with
    fewer rows than were merged before is an error.  Only batch ids and row
    counts reach the driver.
    """
    counted = source.groupBy(F.coalesce(batch.cast("string"), F.lit("")).alias("batch")).count().collect()
    sizes = {r["batch"]: r["count"] for r in counted}
    before = {b: merged.batches[b].source_rows if b in merged.batches else 0 for b in sizes}
    if shrunk := sorted(b for b, n in sizes.items() if n < before[b]):
        raise ValueError(f"batch {shrunk[0]!r} has fewer rows than were merged before; give all rows of a batch")
    return {b: n for b, n in sizes.items() if n > before[b]}


def _of_batches(source: DataFrame, batch: Column, names: dict[str, int]) -> DataFrame:
    tagged = source.withColumn("__batch", F.coalesce(batch.cast("string"), F.lit("")))
    return tagged.where(F.col("__batch").isin(list(names)))


# -- the KPI mart, merged per export-file date ------------------------------

_KEYS = ["customer_id", "customer_segment"]
_COUNTS = ["successful_contacts_count", "total_contacts"]


def kpi_store(spark: SparkSession, folder: str) -> MergeStore:
    """The maintained mart in ``folder``."""
    return MergeStore(spark, f"{folder.rstrip('/')}/mart", _KEYS)


def _dates(folder: str) -> str:
    return f"{folder.rstrip('/')}/dates"


def merged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The export dates in the maintained mart and how many contacts each had."""
    batches = kpi_store(spark, folder).current().batches
    return spark.createDataFrame([(b, e.source_rows) for b, e in batches.items()], "batch string, source_rows long")


def date_counts(spark: SparkSession, folder: str, batches: dict[str, Batch]) -> DataFrame:
    """The counts kept for export dates (``batch``), per customer and segment."""
    schema = f"customer_id long, customer_segment string, {', '.join(f'{c} long' for c in _COUNTS)}, version string, batch string"
    parts = [f"{entry.path}/batch={name or '__HIVE_DEFAULT_PARTITION__'}" for name, entry in batches.items()]
    rows = spark.read.schema(schema).option("basePath", _dates(folder)).parquet(*parts)
    return rows.select(F.coalesce("batch", F.lit("")).alias("batch"), *_KEYS, *_COUNTS)


def _summed(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in _COUNTS))


def _add_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Mart rows with the differences added; a customer left without contacts goes."""
    counts = _summed(rows, by).where("total_contacts > 0")
    rate = F.try_divide(*_COUNTS).cast("double").alias("conversion_rate")
    return counts.select(*by, *_COUNTS, rate)


def merge_customer_kpis(raw: DataFrame, folder: str) -> Commit:
    """Merge the new and grown export dates of ``raw`` into the maintained mart."""
    spark = raw.sparkSession
    store = kpi_store(spark, folder)
    before = store.current()
    grown = grown_batches(raw, export_date(), before)
    if not grown:
        return before
    counts = _of_batches(raw, export_date(), grown).groupBy(
        "__batch", F.col("client_ref").cast("bigint").alias("customer_id"), age_segment("age").alias("customer_segment")
    ).agg(F.count_if(conversion_flag("y") == 1).alias(_COUNTS[0]), F.count(F.lit(1)).alias(_COUNTS[1]))
    path = f"{_dates(folder)}/version={uuid.uuid4().hex}"
    counts.withColumnRenamed("__batch", "batch").write.partitionBy("batch").parquet(path)
    batches = {name: Batch(rows, path) for name, rows in grown.items()}
    changes = date_counts(spark, folder, batches).drop("batch")
    if old := {name: before.batches[name] for name in grown if name in before.batches}:
        taken_back = date_counts(spark, folder, old).select(*_KEYS, *(-F.col(c).alias(c) for c in _COUNTS))
        changes = changes.union(taken_back.toDF(*changes.columns))
    changes = _summed(changes, _KEYS).withColumn("conversion_rate", F.lit(None).cast("double"))
    return store.merge(changes, _add_counts, batches)


def upsert_customer_kpis(raw: DataFrame, folder: str) -> DataFrame:
    """Merge the new and grown export dates of ``raw`` into the maintained mart and return it.

    The result equals the mart built from all merged rows.
    """
    commit = merge_customer_kpis(raw, folder)
    return kpi_store(raw.sparkSession, folder).read(commit).select(*mart.MART_COLUMNS)


# -- current deposits, merged per change date -------------------------------


def _highest_version(rows: DataFrame, by: list[str]) -> DataFrame:
    return latest_per_key(rows.drop(NEW), by, "version")


def upsert_current_deposits(feed: DataFrame, folder: str) -> DataFrame:
    """Merge the new and grown change dates of the deposit feed into the current table and return it.

    A row takes the place of the stored one only if its version is higher.
    """
    store = MergeStore(feed.sparkSession, folder, ["term_id"])
    changed_on = F.date_format(utc_date("updated_at"), "yyyy-MM-dd")
    commit = store.current()
    if grown := grown_batches(feed, changed_on, commit):
        changes = latest_per_key(_of_batches(feed, changed_on, grown).drop("__batch"), ["term_id"], "version")
        commit = store.merge(changes, _highest_version, {name: Batch(rows) for name, rows in grown.items()})
    return store.read(commit).select(*feed.columns)
