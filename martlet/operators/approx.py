"""Approximate aggregates: mergeable sketches that pre-aggregate on the map side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: Sequence[Column | str], column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per group (HyperLogLog++)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[Column | str],
    column: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated quantiles of non-NULL ``column`` per group, each a value present in the group."""
    sketch = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    grouped = df.groupBy(*by).agg(sketch.alias("__q"))
    keys = [c if isinstance(c, str) else c for c in grouped.columns if c != "__q"]
    return grouped.select(*keys, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])
