"""Jobs on subscriptions: against deposits, against landing-page visits, and how likely the next ones are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import conversion_flag, url_parameter, utc_date
from martlet.operators.reshape import select_distinct_rows
from martlet.plans.deposit_jobs import latest_deposits
from martlet.plans.propensity import propensity
from martlet.sources.tables import read_table


def reconciled(calls: DataFrame, deposits: DataFrame) -> DataFrame:
    """Per client, subscribed calls (each delivered row once) against current deposits.

    Deposits are counted per opening day before they meet the calls, so a
    client with very many of them has no more rows than days.
    """
    subscribed = (
        select_distinct_rows(calls.where(F.col("client_ref").isNotNull() & (conversion_flag("y") == 1)), "client_ref", "contacted_at")
        .groupBy("client_ref").agg(F.count("*").alias("calls"), F.min("contacted_at").alias("first_subscribed_at"))
    )
    opened = deposits.where("client_ref is not null").groupBy("client_ref", "opened_on").agg(F.count("*").alias("n"))
    since = F.col("opened_on") >= utc_date("first_subscribed_at")
    counted = subscribed.join(opened, "client_ref", "full").groupBy("client_ref").agg(
        F.coalesce(F.max("calls"), F.lit(0)).alias("subscribed_calls"), F.max("first_subscribed_at").alias("first_subscribed_at"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("deposits"), F.coalesce(F.sum(F.when(since, F.col("n"))), F.lit(0)).alias("deposits_since"),
    )
    outcome = F.when(F.col("subscribed_calls") == 0, "no_call").when(F.col("deposits_since") > 0, "confirmed").otherwise("no_deposit")
    return counted.withColumn("outcome", outcome)


def reconcile_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Clients who said yes but opened no deposit, and deposits without a recorded yes."""
    deposits = latest_deposits(read_table(spark, root, "deposit_terms"), ["client_ref", "opened_on"])
    return reconciled(read_table(spark, root, "contact_raw"), deposits)


def campaign_name(text: Column) -> Column:
    """A campaign's name in lower case without outer spaces; an empty one is NULL."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def call_response(calls: DataFrame, campaigns: DataFrame, hits: DataFrame) -> DataFrame:
    """Per campaign, calls and conversions, and those after a visit of the client for the same campaign.

    Of a client's visits only the first per campaign is joined, so no call
    meets more than one row however many visits there are.
    """
    line = ["source_file", "source_line"]
    once = select_distinct_rows(calls, *line, "client_ref", "contacted_at", conversion_flag("y").alias("won"))
    named = campaigns.dropDuplicates(line).select(*line, campaign_name(F.col("campaign_code")).alias("campaign"))
    visited = campaign_name(F.substring_index(url_parameter("url", "utm_campaign"), "#", 1))
    first_visits = (
        hits.where("client_ref is not null").select("client_ref", visited.alias("campaign"), "hit_at").where("campaign is not null")
        .groupBy("client_ref", "campaign").agg(F.min("hit_at").alias("first_visit"))
    )
    warm = F.col("first_visit") < F.col("contacted_at")
    return once.join(named, line, "left").join(first_visits, ["client_ref", "campaign"], "left").groupBy("campaign").agg(
        F.count("*").alias("calls"), F.sum("won").alias("conversions"),
        F.count_if(warm).alias("warm_calls"), F.count_if(warm & (F.col("won") == 1)).alias("warm_conversions"),
    )


def campaign_call_response(spark: SparkSession, root: str) -> DataFrame:
    """How calls convert with and without an earlier landing-page visit for the same campaign."""
    tables = (read_table(spark, root, name) for name in ("contact_raw", "call_campaigns", "landing_hits"))
    return call_response(*tables)


def subscription_propensity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each call from October 2025 on leads to a subscription, learned from the calls before."""
    return propensity(read_table(spark, root, "contact_raw"))


# The same results in SQL (DuckDB dialect).

RECONCILE_SUBSCRIPTIONS_SQL = """
WITH won AS (SELECT client_ref, COUNT(*) AS calls, MIN(contacted_at) AS first_at FROM (SELECT DISTINCT * FROM contact_raw)
             WHERE client_ref IS NOT NULL AND lower(y) IN ('yes', 'y', '1', 'true', 't') GROUP BY 1),
book AS (SELECT client_ref, opened_on FROM deposit_terms
         QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY version DESC) = 1),
d AS (SELECT b.client_ref, COUNT(*) AS deposits,
             COUNT(*) FILTER (WHERE opened_on >= CAST(first_at AT TIME ZONE 'UTC' AS DATE)) AS since
      FROM book b LEFT JOIN won USING (client_ref) WHERE b.client_ref IS NOT NULL GROUP BY 1)
SELECT client_ref, COALESCE(calls, 0) AS subscribed_calls, first_at AS first_subscribed_at, COALESCE(deposits, 0) AS deposits,
       COALESCE(since, 0) AS deposits_since,
       CASE WHEN calls IS NULL THEN 'no_call' WHEN since > 0 THEN 'confirmed' ELSE 'no_deposit' END AS outcome
FROM won FULL JOIN d USING (client_ref)
"""

CAMPAIGN_CALL_RESPONSE_SQL = """
WITH named AS (SELECT DISTINCT source_file, source_line, NULLIF(lower(trim(campaign_code)), '') AS campaign FROM call_campaigns),
calls AS (SELECT c.client_ref, c.contacted_at, named.campaign, COALESCE(lower(y) IN ('yes', 'y', '1', 'true', 't'), FALSE) AS won
          FROM (SELECT DISTINCT * FROM contact_raw) c LEFT JOIN named USING (source_file, source_line)),
visits AS (SELECT client_ref, hit_at,
                  NULLIF(lower(trim(split_part(split_part(split_part(url, 'utm_campaign=', 2), '&', 1), '#', 1))), '') AS campaign
           FROM landing_hits),
w AS (SELECT *, EXISTS (SELECT 1 FROM visits v WHERE v.client_ref = calls.client_ref AND v.campaign = calls.campaign
                        AND v.hit_at < calls.contacted_at) AS warm FROM calls)
SELECT campaign, COUNT(*) AS calls, COUNT(*) FILTER (WHERE won) AS conversions, COUNT(*) FILTER (WHERE warm) AS warm_calls,
       COUNT(*) FILTER (WHERE warm AND won) AS warm_conversions
FROM w GROUP BY 1
"""
