"""Streaming jobs: the KPI mart, the audit trend and hourly landing hosts.

Each job reads its table as a file stream with an explicit schema, keeps
state and progress in a checkpoint folder, and upserts changed rows into a
stored table through ``KeyedUpsertSink``.  No watermark is set because no
row may be dropped for lateness; the state therefore holds one entry per
result key (and, for the hit stream, per hit id already seen).  The bundled
jobs process everything available and stop, and return the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import age_segment, conversion_flag, url_host, utc_date
from martlet.session import run_dir
from martlet.sources.tables import stream_table
from martlet.streaming.sink import KeyedUpsertSink

# Files per micro-batch.  Each micro-batch rewrites the buckets of the published
# table that it changes, so larger batches save work when many files arrive at once.
FILES_PER_TRIGGER = 64


def _run_to_end(stream: DataFrame, sink: KeyedUpsertSink, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {name} failed: {query.exception()}")


def customer_kpis_stream(contacts: DataFrame) -> DataFrame:
    """The mart as a streaming aggregation over arriving raw contacts."""
    counts = contacts.select(
        F.col("client_ref").alias("customer_id"),
        conversion_flag("y").alias("converted"),
        age_segment("age").alias("customer_segment"),
    ).groupBy("customer_id", "customer_segment").agg(
        F.count_if(F.col("converted") == 1).alias("successful_contacts_count"),
        F.count(F.lit(1)).alias("total_contacts"),
    )
    return counts.select(
        "customer_id",
        "successful_contacts_count",
        "total_contacts",
        F.try_divide(F.col("successful_contacts_count"), F.col("total_contacts")).cast("double").alias("conversion_rate"),
        "customer_segment",
    )


def stream_customer_kpis(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Maintain the KPI mart while raw contact files arrive; return the published mart."""
    base = folder or run_dir(spark, "stream-kpis")
    sink = KeyedUpsertSink(f"{base}/mart", ["customer_id", "customer_segment"])
    stream = customer_kpis_stream(stream_table(spark, root, "contact_raw", max_files_per_trigger=files_per_trigger))
    _run_to_end(stream, sink, f"{base}/checkpoint", "customer_kpis_stream")
    return sink.read(spark)


def audit_trend_stream(audits: DataFrame) -> DataFrame:
    """Audit rows per UTC day and status as a streaming aggregation."""
    return (
        audits.where(F.col("audit_timestamp").isNotNull())
        .groupBy(utc_date("audit_timestamp").alias("audit_date"), "status")
        .agg(F.count(F.lit(1)).alias("daily_checks"))
    )


def stream_audit_trend(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Count audit rows per day and status as they are appended; return the counts."""
    base = folder or run_dir(spark, "stream-audit-trend")
    sink = KeyedUpsertSink(f"{base}/trend", ["audit_date", "status"])
    stream = audit_trend_stream(stream_table(spark, root, "quality_audits", max_files_per_trigger=files_per_trigger))
    _run_to_end(stream, sink, f"{base}/checkpoint", "audit_trend_stream")
    return sink.read(spark)


def landing_host_counts_stream(hits: DataFrame) -> DataFrame:
    """Distinct hits per hour and host; resent hits (same id) count once."""
    unique = hits.dropDuplicates(["hit_id"])
    return (
        unique.groupBy(F.window("hit_at", "1 hour").alias("w"), url_host("url").alias("url_host"))
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(F.col("w.start").alias("window_start"), "url_host", "hits")
    )


def stream_landing_host_counts(
    spark: SparkSession, root: str, folder: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Hourly hits per landing host from the hit stream; return the counts."""
    base = folder or run_dir(spark, "stream-landing-hosts")
    sink = KeyedUpsertSink(f"{base}/hosts", ["window_start", "url_host"])
    stream = landing_host_counts_stream(stream_table(spark, root, "landing_hits", max_files_per_trigger=files_per_trigger))
    _run_to_end(stream, sink, f"{base}/checkpoint", "landing_hosts_stream")
    return sink.read(spark)


# Reference SQL (DuckDB dialect) for the final results of the streams.

STREAM_AUDIT_TREND_SQL = """
SELECT CAST(audit_timestamp AT TIME ZONE 'UTC' AS DATE) AS audit_date, status, COUNT(*) AS daily_checks
FROM quality_audits WHERE audit_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_LANDING_HOST_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT hit_id,
                  time_bucket(INTERVAL 1 HOUR, hit_at) AS window_start,
                  split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''),
                    'https://', ''), '/', 1), '?', 1) AS url_host
           FROM landing_hits)
SELECT window_start, url_host, COUNT(*) AS hits FROM h GROUP BY ALL
"""
