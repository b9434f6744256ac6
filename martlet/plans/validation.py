"""Validation of raw contacts before staging: quarantine rows that cannot be staged."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martlet.session import small_tasks
from martlet.sources import sinks

log = logging.getLogger(__name__)

REASONS = ("missing_age", "missing_y")

# Folder Spark uses for rows whose partition value is NULL (here: valid rows).
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def rejection_reason(age: str = "age", outcome: str = "y"):
    """``missing_age`` when the age is NULL, else ``missing_y`` when the outcome is NULL, else NULL."""
    return F.when(F.col(age).isNull(), F.lit("missing_age")).when(F.col(outcome).isNull(), F.lit("missing_y"))


def split_valid(raw: DataFrame, location: str) -> DataFrame:
    """Write valid rows and rejected rows (with reason) as two tables in one pass.

    Each row gets at most one reason (a missing age first).  The input is
    read once and written once, partitioned by the reason: the rows without
    a reason form table ``contacts_validated`` (columns unchanged), the
    others are published as view ``contacts_quarantine`` (all columns plus
    ``reason``).  The
    count per reason is observed while writing and logged.  Returns the
    rejected rows ``(source_file, source_line, reason)``.
    """
    spark = raw.sparkSession
    tagged = raw.withColumn("reason", rejection_reason())
    obs = Observation(f"validation_{uuid.uuid4().hex[:8]}")
    counted = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )
    path = f"{location.rstrip('/')}/contacts_validation/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    with small_tasks(spark):  # each task sorts its rows by reason
        counted.write.mode("errorifexists").partitionBy("reason").parquet(path)
    metrics = obs.get
    log.info("validated %d contacts; quarantined %s", metrics["rows"], {r: metrics[r] for r in REASONS})

    valid_path = f"{path}/reason={_NULL_PARTITION}"
    if metrics["rows"] == sum(metrics[r] for r in REASONS):
        # Every row was rejected: store an empty valid table with the input's columns.
        spark.createDataFrame([], raw.schema).write.mode("errorifexists").parquet(valid_path)
    sinks.register_table(spark, "contacts_validated", valid_path)
    spark.sql(
        f"CREATE OR REPLACE VIEW contacts_quarantine AS "
        f"SELECT * FROM parquet.`{path}` WHERE reason IS NOT NULL"
    )
    return spark.table("contacts_quarantine").select("source_file", "source_line", "reason")
