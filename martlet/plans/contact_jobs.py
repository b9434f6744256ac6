"""Jobs over the raw call records (``contact_raw``).

Each job takes ``(spark, root)`` with ``root`` the folder of Parquet tables
and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import columns as fn
from martlet.operators import approx, checks, ordered, reshape
from martlet.plans import mart
from martlet.plans.incremental import export_date
from martlet.plans.validation import split_valid
from martlet.session import run_dir, shared_dir, small_tasks, warehouse_dir
from martlet.sources import series, sinks
from martlet.sources.tables import read_table, table_path

# Campaign months as spelled in the exports, in calendar order.
CAMPAIGN_MONTHS = ["mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

STAGING_VIEW = "bank_marketing_dm.stg_bank_marketing"

# Outcome spellings that must never reach staging.
FORBIDDEN_OUTCOMES = ["", "si", " yes"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contact_raw")


def flag_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's outcome text and its 0/1 conversion flag."""
    return mart.flag_conversions(_raw(spark, root)).select("source_file", "source_line", "y", "converted")


def segment_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's age and its young / adult / senior segment."""
    return mart.segment_by_age(_raw(spark, root)).select("source_file", "source_line", "age", "customer_segment")


def stage_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Staged contacts, published as a catalog view that sees contacts added later."""
    query = mart.staging_query(f"parquet.`{table_path(root, 'contact_raw')}`")
    return sinks.materialize_view(spark, STAGING_VIEW, query, warehouse_dir(spark, root))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw contacts with every empty string turned into NULL."""
    return reshape.blank_to_null(_raw(spark, root))


def with_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """A hashed key of (file, line, client reference) for each contact."""
    raw = _raw(spark, root)
    key = fn.surrogate_key(["source_file", "source_line", "client_ref"], nulls_as_empty=True)
    return raw.select("source_file", "source_line", "client_ref", key.alias("surrogate_key"))


def width_bucket_duration(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute call-duration buckets 1..12 over the first hour, 0 and 13 outside."""
    raw = _raw(spark, root)
    bucket = fn.width_bucket("duration", 0, 3600, 12).cast("bigint")
    return raw.select("source_file", "source_line", "duration", bucket.alias("duration_bucket"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that lack a client reference."""
    return checks.check_not_null(_raw(spark, root), "client_ref").select("source_file", "source_line")


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose age is outside 17..100."""
    return checks.check_accepted_range(_raw(spark, root), "age", 17, 100).select("source_file", "source_line", "age")


def check_not_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Forbidden outcome spellings present in the raw contacts."""
    return checks.check_not_accepted_values(_raw(spark, root), "y", FORBIDDEN_OUTCOMES)


def check_not_null_proportion(spark: SparkSession, root: str) -> DataFrame:
    """Export files in which fewer than 98% of contacts carry an age."""
    return checks.check_not_null_proportion(_raw(spark, root), "age", 0.98, 1.0, by=["source_file"])


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 1..N for all contacts in (contacted_at, source_file, source_line) order."""
    raw = _raw(spark, root).select("contacted_at", "source_file", "source_line")
    return ordered.assign_row_ids(raw, ["contacted_at", "source_file", "source_line"])


def generate_series(spark: SparkSession, root: str) -> DataFrame:
    """The integers 1..N, N being the number of raw contact rows."""
    return series.generate_series(spark, _raw(spark, root).count())


def _contact_day_range(spark: SparkSession, root: str):
    day = fn.utc_date("contacted_at")
    bounds = _raw(spark, root).agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        raise ValueError("contact_raw has no contacts, so the contact period is empty")
    return bounds["lo"], bounds["hi"]


def contact_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day from the first to the last contact day."""
    lo, hi = _contact_day_range(spark, root)
    return series.date_spine(spark, "day", lo, hi + dt.timedelta(days=1))


def daily_contact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and conversions per day over the whole period, zero-filled."""
    shared_dir(spark)
    counts = _raw(spark, root).groupBy(fn.utc_date("contacted_at").alias("contact_date")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum(fn.conversion_flag("y")).alias("conversions"),
    ).checkpoint(eager=True)
    lo, hi = counts.agg(F.min("contact_date"), F.max("contact_date")).first()
    if lo is None:
        raise ValueError("contact_raw has no contacts, so the contact period is empty")
    spine = series.date_spine(spark, "day", lo, hi + dt.timedelta(days=1)).select(F.col("date_day").alias("contact_date"))
    # Both sides hold one row per day of the period, so the join is small.
    joined = spine.join(counts, "contact_date", "left")
    return joined.select(
        "contact_date",
        F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
    ).orderBy("contact_date")


def column_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job values, most frequent first."""
    return reshape.column_values(_raw(spark, root), "job")


def pivot_contacts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per job with one count column per campaign month."""
    out = reshape.pivot(_raw(spark, root), ["job"], "month", CAMPAIGN_MONTHS)
    return out.select("job", *[F.col(m).cast("bigint").alias(m) for m in CAMPAIGN_MONTHS])


def dedupe_raw_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Raw contacts with re-delivered identical lines counted once, stored in the shared folder."""
    raw = _raw(spark, root)
    path = run_dir(spark, "distinct-contacts")
    with small_tasks(spark):
        raw.distinct().write.parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def check_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose row count shrinks under de-duplication (re-delivered files).

    Compares each file's rows in the raw table with those of its
    de-duplicated copy; both counts come from one scan and one shuffle.
    """
    return checks.check_rowcount_under_dedupe(_raw(spark, root), ["source_file"])


def validate_raw_contacts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine contacts lacking age or outcome; store valid and rejected rows.

    Valid rows go to table ``contacts_validated``; rejected rows, with their
    reason, to ``contacts_quarantine``.  Returns the rejected rows.
    """
    location = warehouse or warehouse_dir(spark, root)
    return split_valid(_raw(spark, root), location)


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients contacted per month."""
    month = F.trunc(fn.utc_date("contacted_at"), "month").alias("contact_month")
    return approx.approx_distinct(_raw(spark, root), [month], "client_ref", "approx_clients")


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of call duration per age segment."""
    seg = mart.segment_by_age(_raw(spark, root))
    return approx.approx_quantiles(seg, ["customer_segment"], "duration", [0.5, 0.9], ["p50_duration", "p90_duration"])


def check_cardinality_equality(spark: SparkSession, root: str) -> DataFrame:
    """Client references whose frequency differs between contacts and landing hits."""
    hits = read_table(spark, root, "landing_hits")
    return checks.check_cardinality_equality(_raw(spark, root), "client_ref", hits, "client_ref")


# Reference SQL (DuckDB dialect) for the jobs above, over views named after the tables.

BLANK_TO_NULL_SQL = """
SELECT NULLIF(source_file, '') AS source_file, source_line, client_ref, contacted_at, age,
       NULLIF(job, '') AS job, NULLIF(marital, '') AS marital, NULLIF(education, '') AS education,
       NULLIF("default", '') AS "default", NULLIF(housing, '') AS housing, NULLIF(loan, '') AS loan,
       NULLIF(contact, '') AS contact, NULLIF(month, '') AS month, NULLIF(day_of_week, '') AS day_of_week,
       duration, campaign, pdays, previous, NULLIF(poutcome, '') AS poutcome,
       emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed, NULLIF(y, '') AS y
FROM contact_raw
"""

WITH_SURROGATE_KEY_SQL = """
SELECT source_file, source_line, client_ref,
       md5(COALESCE(source_file, '') || '-' || COALESCE(CAST(source_line AS VARCHAR), '') || '-'
           || COALESCE(CAST(client_ref AS VARCHAR), '')) AS surrogate_key
FROM contact_raw
"""

WIDTH_BUCKET_DURATION_SQL = """
SELECT source_file, source_line, duration,
       CAST(CASE WHEN duration IS NULL THEN NULL WHEN duration < 0 THEN 0 WHEN duration >= 3600 THEN 13
                 ELSE floor(duration * 12 / 3600) + 1 END AS BIGINT) AS duration_bucket
FROM contact_raw
"""

CHECK_NOT_NULL_SQL = "SELECT source_file, source_line FROM contact_raw WHERE client_ref IS NULL"

CHECK_ACCEPTED_RANGE_SQL = "SELECT source_file, source_line, age FROM contact_raw WHERE age < 17 OR age > 100"

CHECK_NOT_ACCEPTED_VALUES_SQL = "SELECT DISTINCT y AS value_field FROM contact_raw WHERE y IN ('', 'si', ' yes')"

CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT source_file, COUNT(age) / COUNT(*) AS not_null_proportion
FROM contact_raw GROUP BY source_file
HAVING COUNT(age) / COUNT(*) < 0.98 OR COUNT(age) / COUNT(*) > 1
"""

ASSIGN_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY contacted_at, source_file, source_line) AS customer_id,
       contacted_at, source_file, source_line
FROM contact_raw
"""

GENERATE_SERIES_SQL = """
SELECT CAST(unnest(generate_series(1, (SELECT COUNT(*) FROM contact_raw))) AS BIGINT) AS generated_number
"""

CONTACT_DATE_SPINE_SQL = """
WITH b AS (SELECT MIN(CAST(contacted_at AT TIME ZONE 'UTC' AS DATE)) AS lo,
                  MAX(CAST(contacted_at AT TIME ZONE 'UTC' AS DATE)) AS hi FROM contact_raw)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b
"""

DAILY_CONTACT_COUNTS_SQL = """
WITH b AS (SELECT MIN(CAST(contacted_at AT TIME ZONE 'UTC' AS DATE)) AS lo,
                  MAX(CAST(contacted_at AT TIME ZONE 'UTC' AS DATE)) AS hi FROM contact_raw),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS contact_date FROM b),
c AS (SELECT CAST(contacted_at AT TIME ZONE 'UTC' AS DATE) AS contact_date, COUNT(*) AS contacts,
             COUNT(*) FILTER (WHERE lower(y) IN ('yes', 'y', '1', 'true', 't')) AS conversions
      FROM contact_raw GROUP BY 1)
SELECT d.contact_date, CAST(COALESCE(contacts, 0) AS BIGINT) AS contacts,
       CAST(COALESCE(conversions, 0) AS BIGINT) AS conversions
FROM d LEFT JOIN c USING (contact_date) ORDER BY d.contact_date
"""

COLUMN_VALUES_SQL = """
SELECT job AS value, COUNT(*) AS frequency FROM contact_raw GROUP BY job
ORDER BY frequency DESC, value ASC NULLS FIRST
"""

PIVOT_CONTACTS_BY_MONTH_SQL = "SELECT job, " + ", ".join(
    f"CAST(SUM(CASE WHEN month = '{m}' THEN 1 ELSE 0 END) AS BIGINT) AS {m}" for m in CAMPAIGN_MONTHS
) + " FROM contact_raw GROUP BY job"

DEDUPE_RAW_CONTACTS_SQL = "SELECT DISTINCT * FROM contact_raw"

CHECK_EQUAL_ROWCOUNT_SQL = """
WITH a AS (SELECT source_file, COUNT(*) AS count_a FROM contact_raw GROUP BY 1),
b AS (SELECT source_file, COUNT(*) AS count_b FROM (SELECT DISTINCT * FROM contact_raw) GROUP BY 1)
SELECT a.source_file, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM a JOIN b ON a.source_file = b.source_file WHERE abs(count_a - count_b) > 0
"""

VALIDATE_RAW_CONTACTS_SQL = """
SELECT source_file, source_line,
       CASE WHEN age IS NULL THEN 'missing_age' ELSE 'missing_y' END AS reason
FROM contact_raw WHERE age IS NULL OR y IS NULL
"""

CHECK_CARDINALITY_EQUALITY_SQL = """
WITH a AS (SELECT client_ref AS value, COUNT(*) AS num_rows FROM contact_raw GROUP BY 1),
b AS (SELECT client_ref AS value, COUNT(*) AS num_rows FROM landing_hits GROUP BY 1)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def contact_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag of dialer exports, per export date.

    The export date is the date in the file path.  ``late_contacts`` counts
    calls made two or more days (UTC) before their export date;
    ``max_lag_days`` is the largest gap; ``late_share`` is late over all.
    """
    raw = _raw(spark, root).select(
        F.to_date(export_date(), "yyyy-MM-dd").alias("export_date"), fn.utc_date("contacted_at").alias("call_date")
    )
    lag = F.datediff(F.col("export_date"), F.col("call_date"))
    return raw.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(lag >= 2).alias("late_contacts"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
        (F.count_if(lag >= 2) / F.count(F.lit(1))).alias("late_share"),
    )


CONTACT_LATE_ARRIVALS_SQL = """
WITH r AS (SELECT CAST(regexp_extract(source_file, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS export_date,
                  CAST(contacted_at AT TIME ZONE 'UTC' AS DATE) AS call_date FROM contact_raw)
SELECT export_date, COUNT(*) AS contacts,
       COUNT(*) FILTER (WHERE export_date - call_date >= 2) AS late_contacts,
       CAST(MAX(export_date - call_date) AS BIGINT) AS max_lag_days,
       COUNT(*) FILTER (WHERE export_date - call_date >= 2) / COUNT(*) AS late_share
FROM r GROUP BY export_date
"""


def repeat_contact_intervals(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """How often and how soon clients are called again, per age segment.

    Each delivered line counts once (identical re-delivered rows collapse).
    A call's previous call is the one just before it to the same client
    reference, ordered by call time, then file, line and segment (so the
    result does not depend on how ties are broken); calls without a client
    reference are left out.  Per segment of the calling row:
    ``calls``, ``repeat_calls`` (with a previous call), ``repeat_within``
    (previous call at most ``days`` days earlier) and ``mean_gap_days``.
    The previous call is found on a global sort, so a client with a large
    share of all calls is spread over many tasks.
    """
    calls = reshape.select_distinct_rows(
        _raw(spark, root).where(F.col("client_ref").isNotNull()),
        "client_ref", "contacted_at", "source_file", "source_line", fn.age_segment("age").alias("customer_segment"),
    )
    with_prev = ordered.with_neighbour(
        calls,
        ["client_ref"],
        ["contacted_at", "source_file", "source_line", "customer_segment"],
        ["contacted_at"],
        direction="previous",
    )
    gap_days = (F.unix_micros("contacted_at") - F.unix_micros("previous_contacted_at")) / F.lit(86_400_000_000)
    return with_prev.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("previous_contacted_at").alias("repeat_calls"),
        F.count_if(gap_days <= days).alias("repeat_within"),
        F.avg(gap_days).alias("mean_gap_days"),
    )


REPEAT_CONTACT_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM contact_raw),
w AS (SELECT CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END AS customer_segment,
             client_ref, contacted_at, source_file, source_line
      FROM d WHERE client_ref IS NOT NULL),
o AS (SELECT customer_segment, contacted_at,
             lag(contacted_at) OVER (PARTITION BY client_ref ORDER BY contacted_at, source_file, source_line,
                                     customer_segment) AS prev
      FROM w),
g AS (SELECT *, (epoch_us(contacted_at) - epoch_us(prev)) / 86400000000.0 AS gap FROM o)
SELECT customer_segment, COUNT(*) AS calls, COUNT(prev) AS repeat_calls,
       COUNT(*) FILTER (WHERE gap <= 7) AS repeat_within, AVG(gap) AS mean_gap_days
FROM g GROUP BY customer_segment
"""
