"""Column expressions used by the jobs; all run inside Spark's code generation."""

from martlet.functions.columns import (
    age_segment,
    conversion_flag,
    haversine_distance,
    instant,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    utc_date,
    width_bucket,
)

__all__ = [
    "age_segment",
    "conversion_flag",
    "haversine_distance",
    "instant",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "surrogate_key",
    "url_host",
    "url_parameter",
    "url_path",
    "utc_date",
    "width_bucket",
]
