"""Jobs over the data-quality audit log (``quality_audits``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import checks
from martlet.operators.ordered import next_match_time, with_neighbour
from martlet.plans import reports
from martlet.plans.mart_jobs import SEASON_AS_OF
from martlet.sources.tables import read_table

# Status values an audit row may carry.
ACCEPTED_STATUSES = ["PASS", "FAIL"]


def _audits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_audits")


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: rows and latest run per status and check."""
    return reports.audit_summary(_audits(spark, root))


def recent_audits(spark: SparkSession, root: str) -> DataFrame:
    """Report 6: the fifty newest audit rows."""
    return reports.recent_audits(_audits(spark, root))


def audit_trend(spark: SparkSession, root: str, as_of: dt.datetime | str | None = SEASON_AS_OF) -> DataFrame:
    """Report 7: audit rows per UTC day and status over the last seven days."""
    return reports.audit_trend(_audits(spark, root), as_of)


def explore_audits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (day, check, status) combinations of the log."""
    return reports.explore_audits(_audits(spark, root), ["check_name", "status"], "day")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Status values other than PASS and FAIL, with their row counts."""
    return checks.check_accepted_values(_audits(spark, root), "status", ACCEPTED_STATUSES)


def check_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Checks whose logged status never varies."""
    return checks.check_not_constant(_audits(spark, root), "status", by=["check_name"])


def check_recency(spark: SparkSession, root: str, as_of: dt.datetime | str | None = SEASON_AS_OF) -> DataFrame:
    """Checks that logged nothing in the 36 hours before ``as_of``."""
    return checks.check_recency(_audits(spark, root), "audit_timestamp", "hour", 36, as_of, by=["check_name"])


# Reference SQL (DuckDB dialect) for the jobs above.

CHECK_ACCEPTED_VALUES_SQL = """
SELECT status AS value_field, COUNT(*) AS n_records FROM quality_audits
WHERE status IS NOT NULL AND status NOT IN ('PASS', 'FAIL') GROUP BY status
"""

CHECK_NOT_CONSTANT_SQL = """
SELECT check_name FROM quality_audits GROUP BY check_name HAVING COUNT(DISTINCT status) = 1
"""

CHECK_RECENCY_SQL = """
SELECT check_name, MAX(audit_timestamp) AS most_recent,
       TIMESTAMPTZ '2025-12-29 00:00:00+00' - INTERVAL 36 HOUR AS threshold
FROM quality_audits GROUP BY check_name
HAVING MAX(audit_timestamp) < TIMESTAMPTZ '2025-12-29 00:00:00+00' - INTERVAL 36 HOUR
"""


INVARIANTS = ["customer_id_not_null", "conversion_rate_range", "successful_contacts_count_non_negative"]
RUN_PAUSE_MICROS = 5_000_000  # rows further apart belong to different audit runs


def missing_audit_rows(audits: DataFrame) -> DataFrame:
    """Per invariant and hour, the rows that audit runs of that hour failed to log.

    Rows less than five seconds after the one before belong to the same run; a
    run counts in the UTC hour in which it begins.  The end of each row's run
    is looked up on a global sort, so no task has to hold the whole log.
    """
    rows = (
        audits.where(F.col("check_name").isin(INVARIANTS) & F.col("audit_timestamp").isNotNull())
        .select("check_name", "audit_timestamp").distinct().withColumn("log", F.lit(0))
    )
    pause = F.unix_micros("next_audit_timestamp") - F.unix_micros("audit_timestamp")
    ends = with_neighbour(rows, ["log"], ["audit_timestamp"], ["audit_timestamp"], "next").where(
        F.col("next_audit_timestamp").isNull() | (pause > RUN_PAUSE_MICROS)
    )
    in_run = next_match_time(rows, ends.select("log", "audit_timestamp").distinct(), "log", "audit_timestamp", "run_end")
    counts = [F.count_if(F.col("check_name") == name).alias(name) for name in INVARIANTS]
    runs = in_run.groupBy("run_end").agg(F.min("audit_timestamp").alias("began"), *counts)
    most = F.greatest(*INVARIANTS)
    lacking = [F.struct(F.lit(name).alias("check_name"), (most - F.col(name)).alias("missing")) for name in INVARIANTS]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("began") / 3600) * 3600)
    return (
        runs.select(hour.alias("audit_hour"), F.explode(F.array(*lacking)).alias("m")).where("m.missing > 0")
        .groupBy(F.col("m.check_name").alias("check_name"), "audit_hour").agg(F.sum("m.missing").alias("missing_rows"))
    )


def failure_incidents(audits: DataFrame) -> DataFrame:
    """Per check, each unbroken series of failures: its start, its recovery and its length.

    All failures of a series have the same next success, which is looked up on
    a global sort.  A check's rows with the same time are one result, which
    fails if any of them does.
    """
    results = (
        audits.where("audit_timestamp is not null and check_name is not null and status is not null")
        .groupBy("check_name", "audit_timestamp")
        .agg(F.bool_and(F.upper(F.trim("status")) == "PASS").alias("passed"))
    )
    key = ["check_name", "audit_timestamp"]
    failed, passed = results.where("not passed").select(*key), results.where("passed").select(*key)
    return (
        next_match_time(failed, passed, "check_name", "audit_timestamp", "recovered_at")
        .groupBy("check_name", "recovered_at")
        .agg(F.min("audit_timestamp").alias("failed_from"), F.count(F.lit(1)).alias("failed_results"))
        .select("check_name", "failed_from", "recovered_at", "failed_results")
    )


def audit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which an audit run logged only part of its invariant rows, to catch interrupted runs."""
    return missing_audit_rows(_audits(spark, root))


def audit_incidents(spark: SparkSession, root: str) -> DataFrame:
    """How long each check kept failing, to see how long bad data went unrepaired."""
    return failure_incidents(_audits(spark, root))
