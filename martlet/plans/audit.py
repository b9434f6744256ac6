"""Validating the KPI mart: its six declared checks and the three audited invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import instant
from martlet.operators.checks import Check, check_unique, fewer_rows_delta, run_checks
from martlet.plans.mart import CUSTOMER_KPIS_SQL
from martlet.sources.sinks import append_audit_log
from martlet.sources.tables import AUDIT_LOG_SCHEMA


def mart_checks(table: str = "customer_kpis") -> list[Check]:
    """The mart's declared checks: ids not NULL and unique, rate in [0, 1], successes in [0, 1000]."""
    rate = F.col("conversion_rate")
    success = F.col("successful_contacts_count")
    return [
        Check(f"not_null_{table}_customer_id", row_predicate=F.col("customer_id").isNull()),
        Check(f"unique_{table}_customer_id", offending=lambda df: check_unique(df, "customer_id")),
        Check(f"not_null_{table}_conversion_rate", row_predicate=rate.isNull()),
        Check(f"accepted_range_{table}_conversion_rate", row_predicate=(rate < 0) | (rate > 1)),
        Check(f"not_null_{table}_successful_contacts_count", row_predicate=success.isNull()),
        Check(f"accepted_range_{table}_successful_contacts_count", row_predicate=(success < 0) | (success > 1000)),
    ]


def test_customer_kpis(kpis: DataFrame) -> DataFrame:
    """Run the six declared checks: ``(check_name, failures, should_warn, should_error)``.

    The five row checks share one scan of the mart; the uniqueness check is
    one more aggregate.  Failing checks do not stop the job.
    """
    return run_checks(kpis, mart_checks())


TEST_CUSTOMER_KPIS_SQL = f"""
WITH kpis AS ({CUSTOMER_KPIS_SQL}),
r AS (
  SELECT 'not_null_customer_kpis_customer_id' AS check_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failures FROM kpis
  UNION ALL SELECT 'unique_customer_kpis_customer_id',
    (SELECT COUNT(*) FROM (SELECT customer_id FROM kpis WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'not_null_customer_kpis_conversion_rate', COUNT(*) FILTER (WHERE conversion_rate IS NULL) FROM kpis
  UNION ALL SELECT 'accepted_range_customer_kpis_conversion_rate',
    COUNT(*) FILTER (WHERE conversion_rate < 0 OR conversion_rate > 1) FROM kpis
  UNION ALL SELECT 'not_null_customer_kpis_successful_contacts_count',
    COUNT(*) FILTER (WHERE successful_contacts_count IS NULL) FROM kpis
  UNION ALL SELECT 'accepted_range_customer_kpis_successful_contacts_count',
    COUNT(*) FILTER (WHERE successful_contacts_count < 0 OR successful_contacts_count > 1000) FROM kpis)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM r
"""


def fewer_mart_rows_than_staged(kpis: DataFrame) -> DataFrame:
    """Segments where the mart does not have fewer rows than the staged contacts.

    The staged contacts of a segment are the sum of its mart rows'
    ``total_contacts``, so both counts come from one aggregate over the
    mart.  Returns ``(customer_segment, count_a, count_b, row_count_delta)``.
    """
    paired = kpis.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("count_a"), F.sum("total_contacts").alias("count_b")
    )
    return fewer_rows_delta(paired)


def kpi_violation_counts(kpis: DataFrame) -> DataFrame:
    """One row of invariant violations, counted in a single scan.

    ``null_ids``: NULL ids; ``bad_conversion``: rate NULL or outside [0, 1];
    ``bad_success``: successes NULL or negative.  NULL counts as a violation.
    """
    rate = F.col("conversion_rate")
    success = F.col("successful_contacts_count")
    return kpis.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
        F.count_if(rate.isNull() | (rate < 0) | (rate > 1)).alias("bad_conversion"),
        F.count_if(success.isNull() | (success < 0)).alias("bad_success"),
    )


KPI_VIOLATION_COUNTS_SQL = f"""
WITH kpis AS ({CUSTOMER_KPIS_SQL})
SELECT CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_ids,
       CAST(COUNT(*) FILTER (WHERE conversion_rate IS NULL OR conversion_rate < 0 OR conversion_rate > 1) AS BIGINT)
         AS bad_conversion,
       CAST(COUNT(*) FILTER (WHERE successful_contacts_count IS NULL OR successful_contacts_count < 0) AS BIGINT)
         AS bad_success
FROM kpis
"""

# The audited invariants: check name, the count behind it, and the label of
# that count in the details text.
AUDITED_INVARIANTS = [
    ("customer_id_not_null", "null_ids", "nulls"),
    ("conversion_rate_range", "bad_conversion", "out_of_range"),
    ("successful_contacts_count_non_negative", "bad_success", "negatives"),
]


def audit_rows(kpis: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The three audit rows for the mart: PASS when a count is 0, else FAIL."""
    counts = kpi_violation_counts(kpis)
    ts = instant(as_of)
    rows = F.array(
        *[
            F.struct(
                ts.alias("audit_timestamp"),
                F.lit(name).alias("check_name"),
                F.when(F.col(count) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                F.concat(F.lit(f"{label}="), F.col(count).cast("string")).alias("details"),
            )
            for name, count, label in AUDITED_INVARIANTS
        ]
    )
    return counts.select(F.inline(rows))


def audit_customer_kpis(kpis: DataFrame, log_path: str, as_of: dt.datetime | str | None = None,
                        table: str = "bank_marketing_dm.data_quality_audits") -> DataFrame:
    """Audit the mart and append the three timestamped rows to the log.

    The counts are computed once; the three resulting rows are appended and
    returned.  A FAIL is recorded, never raised.
    """
    spark = kpis.sparkSession
    computed = audit_rows(kpis, as_of).collect()
    rows = spark.createDataFrame([tuple(r) for r in computed], AUDIT_LOG_SCHEMA)
    return append_audit_log(rows, log_path, table)


AUDIT_CUSTOMER_KPIS_SQL = f"""
WITH kpis AS ({CUSTOMER_KPIS_SQL}),
c AS (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS n1,
             COUNT(*) FILTER (WHERE conversion_rate IS NULL OR conversion_rate < 0 OR conversion_rate > 1) AS n2,
             COUNT(*) FILTER (WHERE successful_contacts_count IS NULL OR successful_contacts_count < 0) AS n3
      FROM kpis)
SELECT TIMESTAMPTZ '2025-12-29 00:00:00+00' AS audit_timestamp, 'customer_id_not_null' AS check_name,
       CASE WHEN n1 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, 'nulls=' || n1 AS details FROM c
UNION ALL SELECT TIMESTAMPTZ '2025-12-29 00:00:00+00', 'conversion_rate_range',
       CASE WHEN n2 = 0 THEN 'PASS' ELSE 'FAIL' END, 'out_of_range=' || n2 FROM c
UNION ALL SELECT TIMESTAMPTZ '2025-12-29 00:00:00+00', 'successful_contacts_count_non_negative',
       CASE WHEN n3 = 0 THEN 'PASS' ELSE 'FAIL' END, 'negatives=' || n3 FROM c
"""
