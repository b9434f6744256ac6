"""Staging and the customer KPI mart.

Raw call records become staged contacts (a customer key, the twenty
attributes and a 0/1 conversion flag).  The mart holds, per customer and age
segment, the contacts, the successful contacts and their ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import CONVERSION_SPELLINGS, age_segment, conversion_flag
from martlet.operators.ordered import assign_row_ids
from martlet.sources.tables import ATTRIBUTE_NAMES, CONTACT_ATTRIBUTES

MART_COLUMNS = [
    "customer_id",
    "successful_contacts_count",
    "total_contacts",
    "conversion_rate",
    "customer_segment",
]

# Identifying columns carried through staging when the input has them.
LINE_COLUMNS = ["source_file", "source_line"]


def flag_conversions(df: DataFrame, column: str = "y", name: str = "converted") -> DataFrame:
    """Add the 0/1 conversion flag computed from the free-text outcome."""
    return df.withColumn(name, conversion_flag(column))


def segment_by_age(df: DataFrame, column: str = "age", name: str = "customer_segment") -> DataFrame:
    """Add the young / adult / senior segment computed from the age."""
    return df.withColumn(name, age_segment(column))


def stage_contacts(
    raw: DataFrame,
    id_column: str | None = "client_ref",
    order_by: Sequence[str | Column] | None = None,
    outcome: str = "y",
) -> DataFrame:
    """Staged contacts: line identity, ``customer_id``, the attributes, ``converted``.

    With ``id_column`` the customer key is that column, NULL kept.  Without
    it every row gets its own dense id 1..N, numbered in ``order_by`` order
    when given and in storage order otherwise.  Missing attributes (an older
    export layout) become typed NULLs.  No row is dropped.
    """
    if id_column is None:
        numbered = assign_row_ids(raw, order_by=order_by, name="__customer_id")
        key = F.col("__customer_id")
    else:
        numbered = raw
        key = F.col(id_column).cast("bigint")
    carried = [F.col(c) for c in LINE_COLUMNS if c in raw.columns]
    attributes = [
        F.col(name) if name in raw.columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in CONTACT_ATTRIBUTES
    ]
    return numbered.select(
        *carried,
        key.alias("customer_id"),
        *attributes,
        conversion_flag(outcome).alias("converted"),
    )


def staging_query(source: str) -> str:
    """The staged contacts in Spark SQL, for a view over ``source`` (a table name or ``parquet.`path```)."""
    spellings = ", ".join(f"'{s}'" for s in CONVERSION_SPELLINGS)
    columns = [*LINE_COLUMNS, "CAST(client_ref AS BIGINT) AS customer_id", *(f"`{name}`" for name in ATTRIBUTE_NAMES)]
    flag = f"CAST(COALESCE(LOWER(y) IN ({spellings}), FALSE) AS BIGINT) AS converted"
    return f"SELECT {', '.join([*columns, flag])} FROM {source}"


def customer_kpis(staged: DataFrame, ids_unique: bool = False) -> DataFrame:
    """The KPI mart: one row per (customer_id, customer_segment).

    A NULL customer_id forms its own customer.  ``ids_unique`` states that
    every staged row has its own id, in which case each row already is its
    mart row and no shuffle is needed.
    """
    segmented = staged.select("customer_id", "converted", age_segment("age").alias("customer_segment"))
    if ids_unique:
        return segmented.select(
            "customer_id",
            F.col("converted").alias("successful_contacts_count"),
            F.lit(1).cast("bigint").alias("total_contacts"),
            F.col("converted").cast("double").alias("conversion_rate"),
            "customer_segment",
        )
    grouped = segmented.groupBy("customer_id", "customer_segment").agg(
        F.count_if(F.col("converted") == 1).alias("successful_contacts_count"),
        F.count(F.lit(1)).alias("total_contacts"),
    )
    return grouped.select(
        "customer_id",
        "successful_contacts_count",
        "total_contacts",
        F.try_divide(F.col("successful_contacts_count"), F.col("total_contacts")).cast("double").alias("conversion_rate"),
        "customer_segment",
    )


def build_customer_kpis(raw: DataFrame, id_column: str | None = "client_ref") -> DataFrame:
    """Stage raw contacts and aggregate them into the mart (not yet stored)."""
    if id_column is None:  # numbering stores the rows once; the mart needs only these columns
        raw = raw.select("age", "y")
    staged = stage_contacts(raw, id_column=id_column)
    return customer_kpis(staged, ids_unique=id_column is None)


def customer_kpis_from_counts(counts: DataFrame) -> DataFrame:
    """Mart rows from stored (customer_id, customer_segment, successes, contacts) sums."""
    return counts.select(
        "customer_id",
        F.col("successful_contacts_count").cast("bigint").alias("successful_contacts_count"),
        F.col("total_contacts").cast("bigint").alias("total_contacts"),
        F.try_divide(F.col("successful_contacts_count"), F.col("total_contacts")).cast("double").alias("conversion_rate"),
        "customer_segment",
    )


__all__ = [
    "MART_COLUMNS",
    "build_customer_kpis",
    "customer_kpis",
    "customer_kpis_from_counts",
    "flag_conversions",
    "segment_by_age",
    "stage_contacts",
    "staging_query",
]


# The mart over ``contact_raw`` in SQL (DuckDB dialect), keyed by client reference.
CUSTOMER_KPIS_SQL = """
SELECT client_ref AS customer_id,
       CAST(COUNT(*) FILTER (WHERE lower(y) IN ('yes', 'y', '1', 'true', 't')) AS BIGINT) AS successful_contacts_count,
       CAST(COUNT(*) AS BIGINT) AS total_contacts,
       CAST(COUNT(*) FILTER (WHERE lower(y) IN ('yes', 'y', '1', 'true', 't')) AS DOUBLE) / COUNT(*) AS conversion_rate,
       CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END AS customer_segment
FROM contact_raw
GROUP BY customer_id, customer_segment
"""

# Staged contacts in SQL (DuckDB dialect).
STAGE_CONTACTS_SQL = """
SELECT source_file, source_line, client_ref AS customer_id, age, job, marital, education, "default",
       housing, loan, contact, month, day_of_week, duration, campaign, pdays, previous, poutcome,
       emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed,
       CAST(CASE WHEN lower(y) IN ('yes', 'y', '1', 'true', 't') THEN 1 ELSE 0 END AS BIGINT) AS converted
FROM contact_raw
"""

FLAG_CONVERSIONS_SQL = """
SELECT source_file, source_line, y,
       CAST(CASE WHEN lower(y) IN ('yes', 'y', '1', 'true', 't') THEN 1 ELSE 0 END AS BIGINT) AS converted
FROM contact_raw
"""

SEGMENT_BY_AGE_SQL = """
SELECT source_file, source_line, age,
       CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END AS customer_segment
FROM contact_raw
"""
