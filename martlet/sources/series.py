"""Generated tables: integer series and date spines, produced in parallel by ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive; a bound below 1 raises."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError(f"generate_series needs a positive upper bound, got {upper_bound}")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _truncate(value: dt.date | dt.datetime, datepart: str) -> dt.datetime:
    d = value if isinstance(value, dt.datetime) else dt.datetime(value.year, value.month, value.day)
    if datepart == "second":
        return d.replace(microsecond=0)
    if datepart == "minute":
        return d.replace(second=0, microsecond=0)
    if datepart == "hour":
        return d.replace(minute=0, second=0, microsecond=0)
    day = d.replace(hour=0, minute=0, second=0, microsecond=0)
    if datepart == "day":
        return day
    if datepart == "week":
        return day - dt.timedelta(days=day.weekday())
    if datepart == "month":
        return day.replace(day=1)
    if datepart == "quarter":
        return day.replace(month=3 * ((day.month - 1) // 3) + 1, day=1)
    if datepart == "year":
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown datepart {datepart!r}")


def intervals_between(start: dt.date | dt.datetime, end: dt.date | dt.datetime, datepart: str) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the unit first (weeks start on Monday), as a
    SQL ``datediff`` on that unit counts.
    """
    a, b = _truncate(start, datepart), _truncate(end, datepart)
    if datepart in ("second", "minute", "hour", "day", "week"):
        seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}[datepart]
        return int((b - a).total_seconds() // seconds)
    months = (b.year - a.year) * 12 + (b.month - a.month)
    return {"month": months, "quarter": months // 3, "year": months // 12}[datepart]


def date_spine(
    spark: SparkSession, datepart: str, start_date: dt.date | dt.datetime, end_date: dt.date | dt.datetime
) -> DataFrame:
    """``date_<datepart>``: ``start_date`` plus 0 .. n-1 units, ``end_date`` excluded.

    ``n`` is the number of unit boundaries between the two ends; ``n <= 0``
    raises.  Each offset is added to the original start, so month ends do
    not drift.  Day and coarser units yield dates, finer units timestamps.
    """
    unit = _UNITS.get(datepart)
    if unit is None:
        raise ValueError(f"unknown datepart {datepart!r}")
    n = intervals_between(start_date, end_date, datepart)
    if n <= 0:
        raise ValueError(f"empty date spine from {start_date} to {end_date}")
    coarse = datepart in ("day", "week", "month", "quarter", "year")
    if coarse and not isinstance(start_date, dt.datetime):
        start = F.lit(start_date)
        value = F.timestamp_add(unit, F.col("id"), start.cast("timestamp_ntz")).cast("date")
    else:
        start = F.lit(start_date).cast("timestamp_ntz")
        value = F.timestamp_add(unit, F.col("id"), start)
        if coarse:
            value = value.cast("date")
    return spark.range(n).select(value.alias(f"date_{datepart}"))
