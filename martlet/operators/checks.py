"""Data-quality checks.

Every check returns the offending rows (or groups) as a DataFrame, so an
empty result is a pass.  Grouped checks aggregate with map-side partial
aggregation, so a skewed group costs one partial row per task.
``run_checks`` runs a suite and reports failures per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import instant, row_digest, utc_date
from martlet.operators.ordered import with_neighbour

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bound(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``(unique_field, n_records)`` for each non-NULL value on more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows whose ``column`` lies outside the bounds; NULL passes.

    Bounds may be literals or columns; a missing bound is not checked.
    """
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    c = F.col(column)
    below = (c < _bound(min_value)) if inclusive else (c <= _bound(min_value))
    above = (c > _bound(max_value)) if inclusive else (c >= _bound(max_value))
    if min_value is None:
        bad = above
    elif max_value is None:
        bad = below
    else:
        bad = below | above
    # A NULL comparison drops the row, so NULL passes; the plain predicate is
    # pushed down to the Parquet scan.
    return df.where(bad)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """``(value_field, n_records)`` for each non-NULL value outside ``values``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each forbidden value that occurs, as ``value_field``; NULL is never reported."""
    c = F.col(column)
    return df.where(c.isin(*values)).select(c.alias("value_field")).distinct()


def check_expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows where the predicate is false; a NULL predicate passes.

    With ``column`` the expression is a suffix applied to it, such as ``"= 1"``.
    """
    if column is not None:
        if not isinstance(expression, str):
            raise TypeError("with column, expression must be SQL text")
        predicate = F.expr(f"`{column}` {expression}")
    else:
        predicate = F.expr(expression) if isinstance(expression, str) else expression
    # NOT of a NULL predicate is NULL, which drops the row: NULL passes.
    return df.where(~predicate)


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``column`` is ``''`` (after trimming spaces when asked); NULL passes."""
    c = F.col(column)
    value = F.trim(c) if trim_whitespace else c
    return df.where(value == F.lit(""))


def check_at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-NULL ``column``; ungrouped, an empty or all-NULL table fails."""
    if by:
        return (
            df.groupBy(*by)
            .agg(F.count(F.col(column)).alias("__n"))
            .where(F.col("__n") == 0)
            .select(*by)
        )
    found = df.where(F.col(column).isNotNull()).limit(1)
    return found.agg(F.count(F.lit(1)).alias("non_null_rows")).where(F.col("non_null_rows") == 0)


def check_not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups holding exactly one distinct non-NULL value; an all-NULL group passes."""
    return (
        df.groupBy(*by)
        .agg(F.count_distinct(F.col(column)).alias("__distinct"))
        .where(F.col("__distinct") == 1)
        .select(*by)
    )


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-NULL ``column`` lies outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    return (
        df.groupBy(*by)
        .agg(share.alias("not_null_proportion"))
        .where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each key tuple on more than one row; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(*columns)
    )


_INTERVAL_UNITS = {
    "microsecond": "MICROSECOND",
    "millisecond": "MILLISECOND",
    "second": "SECOND",
    "minute": "MINUTE",
    "hour": "HOUR",
    "day": "DAY",
    "week": "WEEK",
    "month": "MONTH",
    "quarter": "QUARTER",
    "year": "YEAR",
}


def add_interval(ts: Column, datepart: str, amount: int | Column) -> Column:
    """``ts`` plus ``amount`` units of ``datepart`` (calendar-aware for months and years)."""
    unit = _INTERVAL_UNITS.get(datepart.lower())
    if unit is None:
        raise ValueError(f"unknown datepart {datepart!r}")
    n = amount if isinstance(amount, Column) else F.lit(amount)
    return F.timestamp_add(unit, n, ts)


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: dt.datetime | str | None = None,
    ignore_time_component: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., most_recent, threshold)`` for groups whose newest value is too old.

    ``threshold`` is ``as_of`` minus the interval; a group fails when its
    newest non-NULL value is strictly older.  All-NULL groups pass.  With
    ``ignore_time_component`` both sides are compared as dates.
    """
    threshold = add_interval(instant(as_of), datepart, -interval)
    newest = F.max(F.col(field))
    if ignore_time_component:
        threshold = utc_date(threshold)
        if dict(df.dtypes)[field] != "date":
            newest = utc_date(newest)
    grouped = df.groupBy(*by).agg(newest.alias("most_recent"))
    return grouped.select(*by, "most_recent", threshold.alias("threshold")).where(
        F.col("most_recent") < F.col("threshold")
    )


def check_relationships(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: str | Column | None = None,
    to_condition: str | Column | None = None,
) -> DataFrame:
    """One ``id`` per child row whose non-NULL ``column`` has no parent ``field``.

    The parent keys are reduced to distinct values first and broadcast only
    when proven small; otherwise an anti join by shuffle is used.
    """
    child = df if from_condition is None else df.where(from_condition)
    parent = to if to_condition is None else to.where(to_condition)
    keys = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent"), "left_anti"
    )
    return orphans.select(F.col(column).alias("id"))


def _group_counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _paired_counts(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool) -> DataFrame:
    ca = _group_counts(a, by, "count_a")
    cb = _group_counts(b, by, "count_b")
    if not by:
        return ca.crossJoin(cb)
    if strict:
        cond = [ca[c].eqNullSafe(cb[c]) for c in by]
        joined = ca.join(cb, cond, "full")
        keys = [F.coalesce(ca[c], cb[c]).alias(c) for c in by]
        return joined.select(
            *keys,
            F.coalesce(F.col("count_a"), F.lit(0)).alias("count_a"),
            F.coalesce(F.col("count_b"), F.lit(0)).alias("count_b"),
        )
    return ca.join(cb, list(by), "inner")


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Groups whose row counts differ: ``(by..., count_a, count_b, diff_count)``.

    By default a group present on one side only, or with a NULL key, is not
    compared.  With ``strict`` groups are matched NULL-safely and a missing
    side counts 0.  The failure score is the sum of ``diff_count``.  Both
    sides are aggregated before they are joined.
    """
    paired = _paired_counts(a, b, by, strict)
    return paired.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b"))).where(
        F.col("diff_count") > 0
    )


def check_rowcount_under_dedupe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``check_equal_rowcount(df, df.distinct(), by)`` computed in one scan.

    Rows are first counted per distinct whole row, told apart by a digest;
    per group, ``count_a`` is the sum of those counts and ``count_b`` the
    number of distinct rows.  Groups with a NULL key are not compared, as in
    the two-table check.
    """
    keyed = df
    for c in by:
        keyed = keyed.where(F.col(c).isNotNull())
    per_row = keyed.select(*by, *row_digest(df.columns)).groupBy(*by, "__digest1", "__digest2").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*by)
        .agg(F.sum("__n").alias("count_a"), F.count(F.lit(1)).alias("count_b"))
        .withColumn("diff_count", F.col("count_a") - F.col("count_b"))
        .where(F.col("diff_count") > 0)
    )


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Groups where ``a`` does not have strictly fewer rows than ``b``.

    ``row_count_delta`` is the excess of ``a`` over ``b``, 1 for a tie and 0
    otherwise; only positive deltas are returned.
    """
    return fewer_rows_delta(_paired_counts(a, b, by, strict))


def fewer_rows_delta(paired: DataFrame) -> DataFrame:
    """Add ``row_count_delta`` to groups with ``count_a`` and ``count_b``; keep positive deltas."""
    delta = (
        F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
        .when(F.col("count_a") == F.col("count_b"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return paired.withColumn("row_count_delta", delta).where(F.col("row_count_delta") > 0)


def _one_sided_rows(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``a`` or ``b`` found on one side only, with flags ``__in_a``/``__in_b``.

    Both sides are tagged, unioned and grouped on all columns once (NULL
    equal to NULL), so each input is read and shuffled a single time and
    repeated rows collapse in the map-side partial aggregate.
    """
    tagged = a.select(*cols, F.lit(True).alias("__a"), F.lit(False).alias("__b")).unionByName(
        b.select(*cols, F.lit(False).alias("__a"), F.lit(True).alias("__b"))
    )
    grouped = tagged.groupBy(*cols).agg(F.max("__a").alias("__in_a"), F.max("__b").alias("__in_b"))
    return grouped.where(F.col("__in_a") != F.col("__in_b"))


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Rows of each side missing from the other, labelled ``which_diff``.

    Distinct rows are compared with NULL equal to NULL, so repeat counts are
    ignored.  ``precision`` rounds floating and decimal columns first.
    """
    if compare_columns is not None and exclude_columns is not None:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns is None:
        if {c.lower() for c in a.columns} != {c.lower() for c in b.columns}:
            raise ValueError("the two tables have different columns; pass compare_columns")
        excluded = {c.lower() for c in (exclude_columns or [])}
        compare_columns = [c for c in a.columns if c.lower() not in excluded]
    cols = list(compare_columns)

    def prepared(df: DataFrame) -> DataFrame:
        """The compared columns, rounded when a precision is given."""
        out = []
        types = dict(df.dtypes)
        for c in cols:
            col = F.col(c)
            if precision is not None and (types[c] in ("double", "float") or types[c].startswith("decimal")):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out)

    diff = _one_sided_rows(prepared(a), prepared(b), cols)
    label = F.when(F.col("__in_a"), F.lit("a_minus_b")).otherwise(F.lit("b_minus_a"))
    return diff.select(*cols, label.alias("which_diff"))


def equality_score() -> Column:
    """Failure score of ``check_equality`` as an aggregate over its result.

    The score is the number of differing rows plus the absolute imbalance
    between the two sides, e.g. ``diff.agg(equality_score())``.
    """
    a = F.count_if(F.col("which_diff") == "a_minus_b")
    b = F.count_if(F.col("which_diff") == "b_minus_a")
    return F.count(F.lit(1)) + F.abs(a - b)


def check_cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """``(value, num_rows)`` pairs found in one frequency table and not the other.

    NULL is a value.  A value whose counts differ yields two rows.
    """
    fa = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    fb = to.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return _one_sided_rows(fa, fb, ["value", "num_rows"]).select("value", "num_rows")


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows whose value is not the previous value plus the step.

    Within each ``by`` group rows are ordered by ``column``; the first row
    passes.  Returns ``(by..., column, previous_<column>)``.  Repeated values
    fail once per repeat.  The previous row is found without sending a whole
    group to one task.
    """
    base = df.select(*by, column)
    prev_name = f"previous_{column}"
    withprev = with_neighbour(base, by, [column], [column], direction="previous", prefix="previous_")
    prev = F.col(prev_name)
    expected = add_interval(prev, datepart, interval) if datepart else prev + F.lit(interval)
    return withprev.where(F.col(column) != expected).select(*by, column, prev_name)


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Ranges that are inverted or that overlap (or leave gaps) within a partition.

    Rows are ordered by (lower, upper).  ``gaps`` is ``allowed`` (upper <=
    next lower), ``not_allowed`` (upper = next lower) or ``required`` (upper <
    next lower).  The last row of a partition skips that comparison.  NULL
    bounds fail the first flag.  Returns the partition keys, the bounds, the
    next lower bound and the flags.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be allowed, not_allowed or required")
    keys = list(partition_by or [])
    base = df.select(
        *keys,
        F.col(lower_bound_column).alias("lower_bound"),
        F.col(upper_bound_column).alias("upper_bound"),
    )
    nb = with_neighbour(
        base, keys, ["lower_bound", "upper_bound"], ["lower_bound"], direction="next",
        prefix="next_", last_flag="is_last_record",
    )
    lower, upper, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    inside = (lower <= upper) if zero_length_range_allowed else (lower < upper)
    if gaps == "allowed":
        follows = upper <= nxt
    elif gaps == "not_allowed":
        follows = upper == nxt
    else:
        follows = upper < nxt
    flagged = nb.select(
        *keys,
        "lower_bound",
        "upper_bound",
        "next_lower_bound",
        "is_last_record",
        F.coalesce(inside, F.lit(False)).alias("lower_bound_less_than_upper_bound"),
        F.coalesce(follows, F.col("is_last_record")).alias("upper_bound_less_than_or_equal_next_lower_bound"),
    )
    return flagged.where(
        ~F.col("lower_bound_less_than_upper_bound") | ~F.col("upper_bound_less_than_or_equal_next_lower_bound")
    )


@dataclass
class Check:
    """One check of a suite.

    ``row_predicate`` marks offending rows of the checked table (these checks
    share one scan); otherwise ``offending`` returns offending rows or, with
    ``score``, a one-row aggregate column giving the failure score.  ``where``
    filters the table first.  ``warn_if`` and ``error_if`` are comparisons on
    the failure count such as ``"!= 0"`` or ``"> 10"``.
    """

    name: str
    row_predicate: Column | None = None
    offending: Callable[[DataFrame], DataFrame] | None = None
    score: Column | None = None
    where: str | Column | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"


def _threshold(expr: str) -> Column:
    return F.expr(f"failures {expr}")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check_name, failures, should_warn, should_error)`` for each check.

    Row-predicate checks without their own filter are counted in one shared
    aggregate over a single scan; the others each run their own aggregate.
    A failing check never stops the others.
    """
    shared = [c for c in checks if c.row_predicate is not None and c.where is None]
    parts: list[DataFrame] = []
    if shared:
        counts = df.agg(*[F.count_if(F.coalesce(c.row_predicate, F.lit(False))).alias(f"c{i}") for i, c in enumerate(shared)])
        rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(shared)])
        parts.append(counts.select(F.inline(rows)))
    for c in checks:
        if c in shared:
            continue
        target = df if c.where is None else df.where(c.where)
        if c.row_predicate is not None:
            part = target.agg(F.count_if(F.coalesce(c.row_predicate, F.lit(False))).alias("failures"))
        elif c.offending is not None:
            offending = c.offending(target)
            part = offending.agg((c.score if c.score is not None else F.count(F.lit(1))).alias("failures"))
        else:
            raise ValueError(f"check {c.name} has nothing to run")
        parts.append(part.select(F.lit(c.name).alias("check_name"), F.col("failures").cast("bigint")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    order = {c.name: i for i, c in enumerate(checks)}
    thresholds = {c.name: (c.warn_if, c.error_if) for c in checks}
    warn = F.lit(False)
    error = F.lit(False)
    for name, (w, e) in thresholds.items():
        warn = F.when(F.col("check_name") == name, _threshold(w)).otherwise(warn)
        error = F.when(F.col("check_name") == name, _threshold(e)).otherwise(error)
    rank = F.lit(len(order))
    for name, i in order.items():
        rank = F.when(F.col("check_name") == name, F.lit(i)).otherwise(rank)
    return (
        result.select(
            "check_name",
            F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint")).alias("failures"),
        )
        .select("check_name", "failures", warn.alias("should_warn"), error.alias("should_error"), rank.alias("__rank"))
        .orderBy("__rank")
        .drop("__rank")
    )
