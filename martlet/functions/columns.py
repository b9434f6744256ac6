"""Column expressions.

Each function takes column names or ``Column`` objects and returns a
``Column`` built only from Spark's native functions, so the expressions stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Outcome spellings that count as a subscription, compared after lower-casing
# and without trimming.
CONVERSION_SPELLINGS = ("yes", "y", "1", "true", "t")

# Age segments: below 30 is young, 30 to 50 inclusive is adult, anything else
# (including a missing age) is senior.
YOUNG_BELOW = 30
ADULT_UP_TO = 50

# Text that stands for NULL inside a surrogate key unless NULLs are hashed as
# empty text.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Earth radius in miles used by the great-circle distance, and miles to km.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934

_MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conversion_flag(outcome: ColumnOrName = "y") -> Column:
    """1 when the lower-cased outcome is one of the subscription spellings, else 0.

    NULL, empty text and spellings with surrounding blanks give 0.
    """
    return F.when(F.lower(_col(outcome)).isin(*CONVERSION_SPELLINGS), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def age_segment(age: ColumnOrName = "age") -> Column:
    """``young`` below 30, ``adult`` from 30 to 50 inclusive, otherwise ``senior``."""
    a = _col(age)
    return (
        F.when(a < YOUNG_BELOW, F.lit("young"))
        .when(a <= ADULT_UP_TO, F.lit("adult"))
        .otherwise(F.lit("senior"))
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def instant(value: dt.datetime | str | None = None) -> Column:
    """A timestamp literal for an absolute instant.

    Naive datetimes and strings are read as UTC; ``None`` means now.  The
    literal is built from epoch microseconds, so it does not depend on the
    session time zone.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def surrogate_key(fields: Iterable[ColumnOrName], nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined with ``-``.

    A NULL field is hashed as a fixed marker text, or as empty text when
    ``nulls_as_empty`` is set.  The separator is not escaped.
    """
    null_text = F.lit("" if nulls_as_empty else SURROGATE_KEY_NULL)
    parts = [F.coalesce(_col(f).cast("string"), null_text) for f in fields]
    if not parts:
        raise ValueError("surrogate_key needs at least one field")
    return F.md5(F.concat_ws("-", *parts))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Quotient, or NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_add(fields: Iterable[ColumnOrName]) -> Column:
    """Sum across columns with NULL counted as 0; all NULL gives 0."""
    parts = [F.coalesce(_col(f), F.lit(0)) for f in fields]
    if not parts:
        raise ValueError("safe_add needs at least one field")
    return reduce(lambda a, b: a + b, parts)


def safe_subtract(fields: Iterable[ColumnOrName]) -> Column:
    """The first column minus the others, with NULL counted as 0."""
    parts = [F.coalesce(_col(f), F.lit(0)) for f in fields]
    if not parts:
        raise ValueError("safe_subtract needs at least one field")
    return reduce(lambda a, b: a - b, parts)


def width_bucket(
    value: ColumnOrName, min_value: float | Column, max_value: float | Column, num_buckets: int | Column
) -> Column:
    """Equal-width bucket 1..n, closed on the left; 0 below the range, n+1 at or above its top."""
    lo = min_value if isinstance(min_value, Column) else F.lit(min_value)
    hi = max_value if isinstance(max_value, Column) else F.lit(max_value)
    n = num_buckets if isinstance(num_buckets, Column) else F.lit(num_buckets)
    return F.width_bucket(_col(value), lo, hi, n)


def haversine_distance(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName, unit: str = "mi"
) -> Column:
    """Great-circle distance between two points given in degrees, in miles or km."""
    if unit == "mi":
        factor = 1.0
    elif unit == "km":
        factor = KM_PER_MILE
    else:
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(h)) * F.lit(factor)


def _strip_schemes(url: Column, schemes: Iterable[str]) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme), F.lit(""))
    return url


def url_host(url: ColumnOrName) -> Column:
    """Host of a URL by a plain text rule.

    Every ``android-app://``, ``http://`` and ``https://`` is removed, then the
    text before the first ``/`` and before the first ``?`` is kept.  Ports,
    case and fragments stay.
    """
    rest = _strip_schemes(_col(url), ("android-app://", "http://", "https://"))
    return F.substring_index(F.substring_index(rest, "/", 1), "?", 1)


def url_path(url: ColumnOrName) -> Column:
    """Path of a URL without its leading slash, by a plain text rule.

    After removing ``http://`` and ``https://``: the text after the first
    ``/``; without a slash, the text from the first ``?``; otherwise the whole
    text.  Then the part before the first ``?`` is kept, so a query without a
    path gives ``''`` and a bare host gives the host.
    """
    rest = _strip_schemes(_col(url), ("http://", "https://"))
    slash = F.instr(rest, "/")
    query = F.instr(rest, "?")
    after = (
        F.when(slash > 0, rest.substr(slash + 1, F.length(rest)))
        .when(query > 0, rest.substr(query, F.length(rest)))
        .otherwise(rest)
    )
    return F.substring_index(after, "?", 1)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Value of query parameter ``name`` by plain substring matching.

    The text after the first ``name=`` up to the next ``name=`` and the next
    ``&``; NULL when absent or empty.  Nothing is decoded, and ``name`` also
    matches inside longer parameter names.
    """
    after = F.split_part(_col(url), F.lit(f"{name}="), F.lit(2))
    value = F.split_part(after, F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two hash columns that stand for the values of all ``columns`` where rows are only compared.

    Equal rows agree in both.  Rows that differ do not, but for a chance of 1
    in 2**128.  NULL equals NULL and nothing else.
    """
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"__digest{seed}") for seed in (1, 2)]
