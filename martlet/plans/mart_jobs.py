"""Jobs over the KPI mart, each reading the raw tables from a folder.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables, and returns a DataFrame.  Jobs that store results write under
the application's warehouse folder in the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import age_segment, conversion_flag, row_digest
from martlet.operators import checks
from martlet.plans import audit, mart, reports
from martlet.plans.history import update_kpi_history
from martlet.plans.incremental import upsert_customer_kpis
from martlet.session import shared_dir, warehouse_dir
from martlet.sources import fs, sinks
from martlet.sources.tables import read_table

log = logging.getLogger(__name__)

# Cut-off of the 2025 campaign season that the bundled report jobs describe;
# pass ``as_of`` to report on another moment.
SEASON_AS_OF = dt.datetime(2025, 12, 29, tzinfo=dt.timezone.utc)

AUDIT_LOG_TABLE = "bank_marketing_dm.data_quality_audits"


def customer_kpis_frame(spark: SparkSession, root: str) -> DataFrame:
    """The mart computed from ``contact_raw`` (client reference as customer key)."""
    return mart.build_customer_kpis(read_table(spark, root, "contact_raw"))


def materialized_customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The mart computed once and checkpointed to the shared folder.

    Jobs that read the mart in several branches (unions, several
    aggregates, nine reports) use this, so the raw contacts are scanned
    and aggregated once rather than once per branch.
    """
    shared_dir(spark)
    return customer_kpis_frame(spark, root).checkpoint(eager=True)


def build_customer_kpis(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the mart from every raw contact and store it as table ``customer_kpis``."""
    location = warehouse or warehouse_dir(spark, root)
    return sinks.materialize_table(customer_kpis_frame(spark, root), location, "customer_kpis")


def build_customer_kpis_row_ids(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the mart with one dense customer number per raw row and store it."""
    location = warehouse or warehouse_dir(spark, root)
    kpis = mart.build_customer_kpis(read_table(spark, root, "contact_raw"), id_column=None)
    return sinks.materialize_table(kpis, location, "customer_kpis_row_ids")


def segment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Report 1 over the mart: which age segment converts best."""
    return reports.segment_kpis(customer_kpis_frame(spark, root))


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: Overall and per-segment mean rate, sums and distinct customers."""
    return reports.kpi_overview(materialized_customer_kpis(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: the ten best-converting customers."""
    return reports.top_customers(customer_kpis_frame(spark, root))


def conversion_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: customers per segment and rate bucket."""
    return reports.conversion_distribution(customer_kpis_frame(spark, root))


def conversion_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report 8: customers converting below 25%, labelled."""
    return reports.conversion_alerts(customer_kpis_frame(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report 9: headline figures of the mart and the failed audit count."""
    kpis = customer_kpis_frame(spark, root)
    return reports.executive_summary(kpis, read_table(spark, root, "quality_audits"))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary: overall figures beside each segment's rate and successes."""
    return reports.daily_summary(customer_kpis_frame(spark, root))


def explore_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Explore the mart by segment for repeat customers (two or more contacts)."""
    return reports.explore_kpis(customer_kpis_frame(spark, root), ["customer_segment"], "total_contacts >= 2")


def kpi_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """The mart's invariant violations, counted in one scan."""
    return audit.kpi_violation_counts(customer_kpis_frame(spark, root))


def test_customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The mart's six declared checks with failures and warn/error flags."""
    return audit.test_customer_kpis(materialized_customer_kpis(spark, root))


def audit_log_path(spark: SparkSession, root: str, location: str) -> str:
    """The audit log in the warehouse, created from the delivered history when missing.

    The first run copies the existing ``quality_audits`` rows into the log
    once; later runs only append to it.
    """
    path = f"{location.rstrip('/')}/data_quality_audits"
    if not fs.exists(spark, f"{path}/_SUCCESS"):  # a failed first copy is made again
        history = read_table(spark, root, "quality_audits")
        sinks.append_audit_log(history, path, AUDIT_LOG_TABLE)
    return path


def audit_customer_kpis(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = SEASON_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Audit the stored mart and append its three rows to the audit log.

    The mart is built and stored first, then audited from storage.  The log
    lives in the warehouse folder, starts from the delivered audit history
    and keeps growing across runs; the appended rows are returned.
    """
    location = warehouse or warehouse_dir(spark, root)
    stored = build_customer_kpis(spark, root, location)
    log_path = audit_log_path(spark, root, location)
    return audit.audit_customer_kpis(stored, log_path, as_of, AUDIT_LOG_TABLE)


def check_fewer_rows_than(spark: SparkSession, root: str) -> DataFrame:
    """Require fewer mart rows than staged contacts in every segment.

    A segment's staged contacts are exactly the sum of its mart rows'
    contacts, so both counts come from one aggregate over the mart; this
    equals ``checks.check_fewer_rows_than(mart, staged, ["customer_segment"])``
    with a single scan of the raw contacts.
    """
    return audit.fewer_mart_rows_than_staged(customer_kpis_frame(spark, root))


def check_mart_equality(spark: SparkSession, root: str) -> DataFrame:
    """Compare the mart over all raw rows with the mart over de-duplicated rows.

    Equal rows, found by a digest, are counted once, in one scan, and both
    marts come from these counts.
    """
    raw = read_table(spark, root, "contact_raw")
    shared_dir(spark)
    customer = ["customer_id", "customer_segment"]
    lines = raw.select(
        F.col("client_ref").cast("bigint").alias("customer_id"), age_segment("age").alias("customer_segment"),
        conversion_flag("y").alias("converted"), *row_digest(raw.columns),
    )
    lines = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    won = F.col("converted")
    counts = lines.groupBy(*customer).agg(
        F.sum(won * F.col("copies")).alias("won"), F.sum("copies").alias("all"),
        F.sum(won).alias("won_once"), F.count(F.lit(1)).alias("all_once"),
    ).checkpoint(eager=True)

    def kpis(successes: str, contacts: str) -> DataFrame:
        columns = [F.col(successes).alias("successful_contacts_count"), F.col(contacts).alias("total_contacts")]
        return mart.customer_kpis_from_counts(counts.select(*customer, *columns))

    return checks.check_equality(kpis("won", "all"), kpis("won_once", "all_once"))


def report_frames(kpis: DataFrame, audits: DataFrame, as_of) -> dict[str, object]:
    """The nine reports keyed by title, as functions so each builds when exported."""
    t = reports.REPORT_TITLES
    return {
        t["segment_kpis"]: lambda: reports.segment_kpis(kpis),
        t["kpi_overview"]: lambda: reports.kpi_overview(kpis),
        t["top_customers"]: lambda: reports.top_customers(kpis),
        t["conversion_distribution"]: lambda: reports.conversion_distribution(kpis),
        t["audit_summary"]: lambda: reports.audit_summary(audits),
        t["recent_audits"]: lambda: reports.recent_audits(audits),
        t["audit_trend"]: lambda: reports.audit_trend(audits, as_of),
        t["conversion_alerts"]: lambda: reports.conversion_alerts(kpis),
        t["executive_summary"]: lambda: reports.executive_summary(kpis, audits),
    }


def export_reports(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = SEASON_AS_OF, out: str | None = None
) -> DataFrame:
    """Publish the nine reports as CSV datasets and return the per-report status."""
    kpis = materialized_customer_kpis(spark, root)
    audits = read_table(spark, root, "quality_audits")
    folder = out or f"{warehouse_dir(spark, root)}/reports"
    log.info("reports go to %s", folder)
    return sinks.export_reports(spark, report_frames(kpis, audits, as_of), folder)


def incremental_kpis_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep the mart current by merging export dates that are new or have grown.

    A run over the same input finds nothing to merge.  ``store`` is the folder
    of the maintained mart (by default in the warehouse).
    """
    folder = store or f"{warehouse_dir(spark, root)}/maintained_kpis"
    return upsert_customer_kpis(read_table(spark, root, "contact_raw"), folder)


def backfill_kpi_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each segment's conversion as of every load date, to chart how the campaign developed.

    The history is stored beside the maintained mart and continued by later
    runs; a file that arrives late corrects its load date and all later ones.
    """
    folder = store or f"{warehouse_dir(spark, root)}/maintained_kpis"
    return update_kpi_history(read_table(spark, root, "contact_raw"), folder)


# Reference SQL (DuckDB dialect) for the consistency checks above.

_DEDUPED_MART_SQL = mart.CUSTOMER_KPIS_SQL.replace("FROM contact_raw", "FROM (SELECT DISTINCT * FROM contact_raw)")

CHECK_MART_EQUALITY_SQL = f"""
WITH a AS ({mart.CUSTOMER_KPIS_SQL}), b AS ({_DEDUPED_MART_SQL})
(SELECT *, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT *, 'b_minus_a' AS which_diff FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
"""

CHECK_FEWER_ROWS_THAN_SQL = f"""
WITH a AS (SELECT customer_segment, COUNT(*) AS count_a FROM ({mart.CUSTOMER_KPIS_SQL}) GROUP BY 1),
b AS (SELECT CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END AS customer_segment,
             COUNT(*) AS count_b FROM contact_raw GROUP BY 1),
p AS (SELECT a.customer_segment, count_a, count_b,
             CAST(CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS BIGINT)
               AS row_count_delta
      FROM a JOIN b ON a.customer_segment = b.customer_segment)
SELECT * FROM p WHERE row_count_delta > 0
"""
