"""Jobs over the landing-page visits (``landing_hits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import columns as fn
from martlet.operators import approx, checks
from martlet.operators.ordered import next_match_time
from martlet.sources.tables import read_table


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_hits")


def url_host(spark: SparkSession, root: str) -> DataFrame:
    """The host part of each landing-page URL."""
    return _hits(spark, root).select("hit_id", "url", fn.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, root: str) -> DataFrame:
    """The path of each landing-page URL, without its leading slash."""
    return _hits(spark, root).select("hit_id", "url", fn.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, root: str) -> DataFrame:
    """The ``cid`` campaign parameter of each landing-page URL."""
    return _hits(spark, root).select("hit_id", "url", fn.url_parameter("url", "cid").alias("cid_value"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Hit ids that occur on more than one row (resent hits)."""
    return checks.check_unique(_hits(spark, root), "hit_id")


def check_not_empty_string(spark: SparkSession, root: str) -> DataFrame:
    """Hits whose referrer is empty or only blanks."""
    return checks.check_not_empty_string(_hits(spark, root), "referrer").select("hit_id", "referrer")


def campaign_traffic_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Hits, identified clients and hosts reached per (utm_campaign, utm_source).

    Resent hits share their id and count once.  The distinct counts are
    computed in one aggregation that Spark splits into partial aggregates.
    """
    hits = _hits(spark, root).select(
        fn.url_parameter("url", "utm_campaign").alias("utm_campaign"),
        fn.url_parameter("url", "utm_source").alias("utm_source"),
        "hit_id",
        "client_ref",
        fn.url_host("url").alias("url_host"),
    )
    return hits.groupBy("utm_campaign", "utm_source").agg(
        F.count_distinct("hit_id").alias("hits"),
        F.count_distinct("client_ref").alias("clients"),
        F.count_distinct("url_host").alias("hosts"),
    )


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct identified visitors per UTC day."""
    day = fn.utc_date("hit_at").alias("visit_date")
    return approx.approx_distinct(_hits(spark, root), [day], "client_ref", "approx_visitors")


# Reference SQL (DuckDB dialect) for the jobs above.

_HOST_SQL = (
    "split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),"
    " '/', 1), '?', 1)"
)

URL_HOST_SQL = f"SELECT hit_id, url, {_HOST_SQL} AS url_host FROM landing_hits"

URL_PATH_SQL = """
WITH s AS (SELECT hit_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS r FROM landing_hits)
SELECT hit_id, url,
       split_part(CASE WHEN strpos(r, '/') > 0 THEN substr(r, strpos(r, '/') + 1)
                       WHEN strpos(r, '?') > 0 THEN substr(r, strpos(r, '?'))
                       ELSE r END, '?', 1) AS url_path
FROM s
"""

URL_PARAMETER_SQL = """
SELECT hit_id, url, NULLIF(split_part(split_part(url, 'cid=', 2), '&', 1), '') AS cid_value FROM landing_hits
"""

CHECK_UNIQUE_SQL = """
SELECT hit_id AS unique_field, COUNT(*) AS n_records FROM landing_hits
WHERE hit_id IS NOT NULL GROUP BY hit_id HAVING COUNT(*) > 1
"""

CHECK_NOT_EMPTY_STRING_SQL = "SELECT hit_id, referrer FROM landing_hits WHERE trim(referrer) = ''"

CAMPAIGN_TRAFFIC_BY_SOURCE_SQL = f"""
SELECT NULLIF(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') AS utm_campaign,
       NULLIF(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       COUNT(DISTINCT hit_id) AS hits, COUNT(DISTINCT client_ref) AS clients,
       COUNT(DISTINCT {_HOST_SQL}) AS hosts
FROM landing_hits GROUP BY 1, 2
"""


def hit_to_subscription(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Identified landing visits followed by a subscription within ``days`` days, per campaign.

    A subscription is a call whose outcome counts as converted, by the same
    client reference, at or after the visit.  Resent hits count once.  The
    next subscription of each visit is found with a sorted as-of lookup, so
    a client with very many visits and calls does not produce visit-call
    pairs.  Per ``utm_campaign`` (NULL a value): identified visits, those
    followed by a subscription, and the distinct clients behind each.
    """
    hits = (
        _hits(spark, root)
        .where(F.col("client_ref").isNotNull())
        .dropDuplicates(["hit_id"])
        .select("hit_id", "client_ref", "hit_at", fn.url_parameter("url", "utm_campaign").alias("utm_campaign"))
    )
    conversions = (
        read_table(spark, root, "contact_raw")
        .where(fn.conversion_flag("y") == 1)
        .select("client_ref", F.col("contacted_at").alias("hit_at"))
    )
    looked_up = next_match_time(hits, conversions, "client_ref", "hit_at", name="next_subscription")
    within = F.col("next_subscription") <= F.col("hit_at") + F.make_dt_interval(F.lit(days))
    return looked_up.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(within).alias("converted_visits"),
        F.count_distinct("client_ref").alias("visitors"),
        F.count_distinct(F.when(within, F.col("client_ref"))).alias("converted_visitors"),
    )


HIT_TO_SUBSCRIPTION_SQL = """
WITH h AS (SELECT DISTINCT hit_id, client_ref, hit_at,
                  NULLIF(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '') AS utm_campaign
           FROM landing_hits WHERE client_ref IS NOT NULL),
s AS (SELECT client_ref, contacted_at FROM contact_raw WHERE lower(y) IN ('yes', 'y', '1', 'true', 't')),
f AS (SELECT h.*, EXISTS (SELECT 1 FROM s WHERE s.client_ref = h.client_ref AND s.contacted_at >= h.hit_at
                          AND s.contacted_at <= h.hit_at + INTERVAL 30 DAY) AS within FROM h)
SELECT utm_campaign, COUNT(*) AS visits, COUNT(*) FILTER (WHERE within) AS converted_visits,
       COUNT(DISTINCT client_ref) AS visitors, COUNT(DISTINCT CASE WHEN within THEN client_ref END) AS converted_visitors
FROM f GROUP BY utm_campaign
"""
