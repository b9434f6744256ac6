"""Jobs over the term-deposit change feed (``deposit_terms``) and the branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import columns as fn
from martlet.operators import checks, ordered, reshape
from martlet.plans.incremental import upsert_current_deposits
from martlet.session import warehouse_dir
from martlet.sources.tables import read_table


def _deposits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deposit_terms")


def select_star(spark: SparkSession, root: str) -> DataFrame:
    """Deposit columns without holder coordinates and change time, prefixed ``t_``."""
    return reshape.select_star(_deposits(spark, root), exclude=["HOLDER_LAT", "Holder_Lon", "UPDATED_AT"], prefix="t_")


def with_safe_divide(spark: SparkSession, root: str) -> DataFrame:
    """Bonus-to-amount ratio of each deposit row, NULL for zero or missing operands."""
    return _deposits(spark, root).select("term_id", "version", fn.safe_divide("bonus", "amount").alias("bonus_ratio"))


def with_safe_add(spark: SparkSession, root: str) -> DataFrame:
    """Gross deposit value: amount plus bonus, a missing part counted as 0."""
    return _deposits(spark, root).select(
        "term_id", "version", fn.safe_add(["amount", "bonus"]).cast("double").alias("gross_amount")
    )


def with_safe_subtract(spark: SparkSession, root: str) -> DataFrame:
    """Net deposit value: amount minus fee, a missing part counted as 0."""
    return _deposits(spark, root).select(
        "term_id", "version", fn.safe_subtract(["amount", "fee"]).cast("double").alias("net_amount")
    )


def check_expression_is_true(spark: SparkSession, root: str) -> DataFrame:
    """Deposit rows that mature before they open."""
    bad = checks.check_expression_is_true(_deposits(spark, root), "matures_on >= opened_on")
    return bad.select("term_id", "version", "opened_on", "matures_on")


# Deposit attributes published in long form, in this order.
UNPIVOTED_ATTRIBUTES = ["client_ref", "branch_id", "product", "opened_on", "matures_on", "status"]


def unpivot_deposit_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row per deposit version and attribute, values as text."""
    deposits = _deposits(spark, root)
    removed = [c for c in deposits.columns if c not in ("term_id", "version", *UNPIVOTED_ATTRIBUTES)]
    picked = deposits.select("term_id", "version", *UNPIVOTED_ATTRIBUTES)
    return reshape.unpivot(picked, exclude=["term_id", "version"], remove=removed)


def branch_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance in km from each deposit holder to the selling branch.

    The branch table is small and fixed; it is broadcast only after its size
    is checked, otherwise the join shuffles.
    """
    deposits = _deposits(spark, root)
    branches = read_table(spark, root, "branches").select(
        F.col("branch_id").alias("b_id"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon")
    )
    joined = deposits.join(branches, F.col("branch_id") == F.col("b_id"), "left")
    distance = fn.haversine_distance("holder_lat", "holder_lon", "b_lat", "b_lon", unit="km")
    return joined.select("term_id", "version", "branch_id", distance.alias("distance_km"))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Deposit rows whose selling branch is missing from the branch table."""
    return checks.check_relationships(
        _deposits(spark, root), "branch_id", read_table(spark, root, "branches"), "branch_id"
    )


def check_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    """Clients none of whose deposit rows carries a bonus."""
    return checks.check_at_least_one(_deposits(spark, root), "bonus", by=["client_ref"])


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """(term_id, version) pairs that occur more than once in the feed."""
    return checks.check_unique_combination(_deposits(spark, root), ["term_id", "version"])


def check_sequential_versions(spark: SparkSession, root: str) -> DataFrame:
    """Deposit versions that do not follow the previous one by exactly one."""
    return checks.check_sequential_values(_deposits(spark, root), "version", interval=1, by=["term_id"])


def latest_deposits(deposits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The highest version of each deposit: the whole row, or only ``columns``.

    Rows sharing a deposit and version are copies, so keeping only the
    needed columns picks the same values and lets the scan read just those.
    """
    if columns is not None:
        deposits = deposits.select("term_id", "version", *[c for c in columns if c not in ("term_id", "version")])
    return ordered.latest_per_key(deposits, ["term_id"], "version")


def deduplicate_deposit_terms(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each deposit from the change feed."""
    return latest_deposits(_deposits(spark, root))


def check_deposit_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose current deposits overlap in time (or are inverted)."""
    current = latest_deposits(_deposits(spark, root), ["client_ref", "opened_on", "matures_on"])
    return checks.check_mutually_exclusive_ranges(
        current, "opened_on", "matures_on", partition_by=["client_ref"], gaps="allowed",
        zero_length_range_allowed=False,
    )


# Reference SQL (DuckDB dialect) for the jobs above.

SELECT_STAR_SQL = """
SELECT term_id AS t_term_id, version AS t_version, client_ref AS t_client_ref, branch_id AS t_branch_id,
       product AS t_product, opened_on AS t_opened_on, matures_on AS t_matures_on, amount AS t_amount,
       rate_pct AS t_rate_pct, bonus AS t_bonus, fee AS t_fee, status AS t_status
FROM deposit_terms
"""

WITH_SAFE_DIVIDE_SQL = """
SELECT term_id, version, CASE WHEN amount = 0 THEN NULL ELSE bonus / amount END AS bonus_ratio FROM deposit_terms
"""

WITH_SAFE_ADD_SQL = "SELECT term_id, version, COALESCE(amount, 0) + COALESCE(bonus, 0) AS gross_amount FROM deposit_terms"

WITH_SAFE_SUBTRACT_SQL = "SELECT term_id, version, COALESCE(amount, 0) - COALESCE(fee, 0) AS net_amount FROM deposit_terms"

CHECK_EXPRESSION_IS_TRUE_SQL = """
SELECT term_id, version, opened_on, matures_on FROM deposit_terms WHERE NOT (matures_on >= opened_on)
"""

UNPIVOT_DEPOSIT_TERMS_SQL = " UNION ALL ".join(
    f"SELECT term_id, version, '{c}' AS field_name, CAST({c} AS VARCHAR) AS value FROM deposit_terms"
    for c in UNPIVOTED_ATTRIBUTES
)

BRANCH_DISTANCE_SQL = """
SELECT d.term_id, d.version, d.branch_id,
       2 * 3961 * asin(sqrt(pow(sin(radians(b.lat - d.holder_lat) / 2), 2)
         + cos(radians(d.holder_lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - d.holder_lon) / 2), 2)))
         * 1.60934 AS distance_km
FROM deposit_terms d LEFT JOIN branches b ON d.branch_id = b.branch_id
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT d.branch_id AS id FROM deposit_terms d
WHERE d.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = d.branch_id)
"""

CHECK_AT_LEAST_ONE_SQL = "SELECT client_ref FROM deposit_terms GROUP BY client_ref HAVING COUNT(bonus) = 0"

CHECK_UNIQUE_COMBINATION_SQL = "SELECT term_id, version FROM deposit_terms GROUP BY ALL HAVING COUNT(*) > 1"

CHECK_SEQUENTIAL_VERSIONS_SQL = """
WITH w AS (SELECT term_id, version, lag(version) OVER (PARTITION BY term_id ORDER BY version) AS previous_version
           FROM deposit_terms)
SELECT term_id, version, previous_version FROM w WHERE version <> previous_version + 1
"""

DEDUPLICATE_DEPOSIT_TERMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY version DESC) AS rn FROM deposit_terms)
WHERE rn = 1
"""

CHECK_DEPOSIT_RANGES_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
       SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY version DESC) AS rn FROM deposit_terms)
     WHERE rn = 1),
w AS (SELECT client_ref, opened_on AS lower_bound, matures_on AS upper_bound,
             lead(opened_on) OVER (PARTITION BY client_ref ORDER BY opened_on NULLS FIRST, matures_on NULLS FIRST)
               AS next_lower_bound,
             row_number() OVER (PARTITION BY client_ref ORDER BY opened_on NULLS FIRST, matures_on NULLS FIRST)
               = COUNT(*) OVER (PARTITION BY client_ref) AS is_last_record
      FROM cur),
f AS (SELECT *, COALESCE(lower_bound < upper_bound, false) AS lower_bound_less_than_upper_bound,
             COALESCE(upper_bound <= next_lower_bound, is_last_record)
               AS upper_bound_less_than_or_equal_next_lower_bound
      FROM w)
SELECT * FROM f
WHERE NOT lower_bound_less_than_upper_bound OR NOT upper_bound_less_than_or_equal_next_lower_bound
"""


def status_history(feed: DataFrame) -> DataFrame:
    """Each status a deposit held, with the time from one change to the next.

    A version takes effect when it arrives, unless a higher one is there
    already.  Statuses are compared in lower case without outer spaces; NULL
    is one of them.  A deposit has few versions, so a window per deposit is
    small.
    """
    status = F.lower(F.trim("status"))
    at_once = feed.where("updated_at is not null").groupBy("term_id", "updated_at").agg(
        F.max("version").alias("version"), F.max_by(status, "version").alias("status")
    )
    in_time = Window.partitionBy("term_id").orderBy("updated_at")
    before = F.max("version").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    effective = at_once.withColumn("before", before).where("before is null or version > before")
    changed = effective.withColumn("old", F.lag("status").over(in_time)).where(
        F.col("before").isNull() | ~F.col("status").eqNullSafe(F.col("old"))
    )
    return changed.select(
        "term_id", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to")
    )


def deposit_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Per deposit, each status it held and from when to when, built from the change feed."""
    return status_history(read_table(spark, root, "deposit_terms"))


def deposit_terms_current_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Maintain the current-state deposit table by merging change dates that are new or have grown.

    A run over the same feed finds nothing to merge.  ``store`` is the folder
    of the maintained table (by default in the warehouse).
    """
    folder = store or f"{warehouse_dir(spark, root)}/current_deposits"
    return upsert_current_deposits(_deposits(spark, root), folder)


def branch_deposit_book(spark: SparkSession, root: str) -> DataFrame:
    """The current deposit book per branch region.

    Current deposits are the latest version of each deposit.  They are
    joined to the (small, size-checked, broadcast) branch table;
    ``branch_known`` is false for deposits whose branch is missing or NULL.
    Per region: deposits, active deposits (status ``active`` ignoring case
    and blanks), total amount and mean rate.
    """
    current = latest_deposits(_deposits(spark, root), ["branch_id", "status", "amount", "rate_pct"])
    branches = read_table(spark, root, "branches").select(F.col("branch_id").alias("b_id"), "region")
    joined = current.join(branches, F.col("branch_id") == F.col("b_id"), "left")
    return joined.groupBy("region", F.col("b_id").isNotNull().alias("branch_known")).agg(
        F.count(F.lit(1)).alias("deposits"),
        F.count_if(F.lower(F.trim(F.col("status"))) == "active").alias("active_deposits"),
        F.sum("amount").alias("total_amount"),
        F.avg("rate_pct").alias("avg_rate_pct"),
    )


BRANCH_DEPOSIT_BOOK_SQL = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
       SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY version DESC) AS rn FROM deposit_terms)
     WHERE rn = 1)
SELECT b.region, b.branch_id IS NOT NULL AS branch_known, COUNT(*) AS deposits,
       COUNT(*) FILTER (WHERE lower(trim(c.status)) = 'active') AS active_deposits,
       SUM(c.amount) AS total_amount, AVG(c.rate_pct) AS avg_rate_pct
FROM cur c LEFT JOIN branches b ON c.branch_id = b.branch_id
GROUP BY ALL
"""
