"""Order-dependent operators that stay balanced when keys are skewed.

A window partitioned by a key sends every row of that key to one task, so a
key that holds a third of the table would be sorted by a single task.  The
operators here avoid that:

* ``assign_row_ids`` numbers rows densely from 1.  Rows are range-partitioned
  by the ordering (plus a unique tie-break, so even identical rows spread
  across ranges), each partition counts its rows, and a row's id is the
  number of rows in earlier partitions plus its position in its own.  Only
  one count per partition reaches the small offsets table.
* ``with_neighbour`` attaches the previous or next row within a group.  The
  table is globally sorted by group and order with the same range
  partitioning, each range looks up neighbours locally, and the one row that
  crosses each range boundary is taken from a table with one edge row per
  range.
* ``latest_per_key`` and ``deduplicate`` keep one row per key with an
  aggregate (``max`` of a struct), which Spark pre-aggregates on the map
  side, so a hot key costs one row per map task in the shuffle.

The range-sorted intermediate is checkpointed to the session's checkpoint
folder, which fixes partition membership and order for the later passes and
cuts the lineage, so a lost executor does not force a re-sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import shared_dir

_TIE = "__tie"
_PID = "__pid"
_POS = "__pos"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sort_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_sorted(df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order_by`` plus a unique tie-break.

    The result is checkpointed, and carries ``__pid`` (its partition) and
    ``__pos`` (increasing in global sort order, consecutive inside a
    partition).
    """
    shared_dir(df.sparkSession)
    keys = [*_sort_cols(order_by), F.col(_TIE)]
    n = _num_partitions(df, num_partitions)
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
    )
    return ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())


def _partition_offsets(positioned: DataFrame) -> DataFrame:
    """Rows in all earlier partitions, per partition id (one row per partition)."""
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PID, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))


def assign_row_ids(
    df: DataFrame,
    order_by: Sequence[str | Column] | None = None,
    name: str = "customer_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` holding ids 1..N, each used once, over the whole table.

    With ``order_by`` the ids follow that (ascending) order; rows that tie on
    it get consecutive ids in an arbitrary order.  Without it the ids follow
    the order in which Spark reads the rows.  Either way the rows are
    checkpointed first, so that counting and numbering see the same
    partitions even if a second scan would be split differently.  The offsets
    table has one row per partition, so broadcasting it is bounded by the
    partition count.
    """
    if order_by:
        positioned = range_sorted(df, order_by, num_partitions)
    else:
        shared_dir(df.sparkSession)
        positioned = df.checkpoint(eager=True).withColumn(_PID, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    offsets = F.broadcast(_partition_offsets(positioned))
    local = F.col(_POS).bitwiseAND(F.lit(_LOCAL_MASK))
    numbered = positioned.join(offsets, _PID).withColumn(name, (F.col("__offset") + local + F.lit(1)).cast("bigint"))
    return numbered.select(name, *df.columns)


def with_neighbour(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    num_partitions: int | None = None,
    last_flag: str | None = None,
) -> DataFrame:
    """Add the previous (or next) row's ``columns`` within each ``partition_by`` group.

    Rows are ordered by ``order_by`` ascending with NULLs first; rows that tie
    are ordered arbitrarily but each still sees exactly one neighbour.  The
    new columns are named ``prefix + column`` (``previous_`` or ``next_`` by
    default) and are NULL for the first (last) row of a group.  NULL group
    keys form one group.  ``last_flag`` names an optional boolean column that
    is true on the last row of each group (needs ``direction="next"``).
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    if last_flag and direction != "next":
        raise ValueError("last_flag needs direction='next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    group = list(partition_by)
    payload = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)], *[F.col(c) for c in columns])
    positioned = range_sorted(df, [*group, *order_by], num_partitions).withColumn("__payload", payload)

    within = Window.partitionBy(_PID).orderBy(_POS)
    step = F.lag if direction == "previous" else F.lead
    local = positioned.withColumn("__nb", step("__payload", 1).over(within))

    # One edge row per non-empty partition: its last row (for previous) or
    # first row (for next), then the edge of the neighbouring partition.
    pick = F.max_by if direction == "previous" else F.min_by
    edges = positioned.groupBy(_PID).agg(pick("__payload", _POS).alias("__edge"))
    across = Window.orderBy(_PID)
    edges = edges.select(_PID, step("__edge", 1).over(across).alias("__cross"))
    joined = local.join(F.broadcast(edges), _PID, "left")
    nb = F.coalesce(F.col("__nb"), F.col("__cross"))

    same_group = F.lit(True)
    for i, c in enumerate(group):
        same_group = same_group & F.col(c).eqNullSafe(nb.getField(f"g{i}"))
    has_nb = nb.isNotNull() & same_group
    out = joined.select(
        *df.columns,
        *[F.when(has_nb, nb.getField(c)).alias(prefix + c) for c in columns],
        *([(~has_nb).alias(last_flag)] if last_flag else []),
    )
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """One whole row per key: the one with the greatest ``order_column``.

    NULL order values rank lowest.  Among rows that tie on the order value,
    the one greatest in the remaining columns is kept, so the choice is
    deterministic.  Column order is preserved.
    """
    rest = [c for c in df.columns if c not in keys and c != order_column]
    best = F.max(F.struct(F.col(order_column), *[F.col(c) for c in rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("__best").getField(c).alias(c) for c in [order_column, *rest]]
    ).select(*df.columns)


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first whole row per ``partition_by`` key under ``order_by``.

    ``order_by`` entries are column names, optionally followed by ``asc`` or
    ``desc`` (``"version desc"``).  When all entries share one direction the
    first row is found with an aggregate that pre-aggregates per map task;
    mixed directions fall back to a ranked window.  Ties are broken by the
    remaining columns.  NULLs sort first ascending and last descending.
    """
    parsed = []
    for entry in order_by:
        parts = entry.split()
        direction = parts[1].lower() if len(parts) > 1 else "asc"
        if direction not in ("asc", "desc"):
            raise ValueError(f"bad ordering {entry!r}")
        parsed.append((parts[0], direction))
    directions = {d for _, d in parsed}
    keys = list(partition_by)
    if len(directions) == 1:
        names = [c for c, _ in parsed]
        rest = [c for c in df.columns if c not in keys and c not in names]
        row = F.struct(*[F.col(c) for c in [*names, *rest]])
        agg = F.max(row) if directions == {"desc"} else F.min(row)
        return df.groupBy(*keys).agg(agg.alias("__best")).select(
            *keys, *[F.col("__best").getField(c).alias(c) for c in [*names, *rest]]
        ).select(*df.columns)
    ordering = [F.col(c).desc() if d == "desc" else F.col(c).asc() for c, d in parsed]
    ordering += [F.col(c) for c in df.columns if c not in keys and c not in {c for c, _ in parsed}]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def next_match_time(
    events: DataFrame,
    matches: DataFrame,
    key: str,
    time: str,
    name: str = "next_match_time",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add to each event the earliest ``matches`` time at or after it for the same key.

    An as-of lookup without emitting pairs: events and matches are sorted
    together by (key, time), events before matches at equal times, in
    ranges of a global sort, so a hot key is spread over many ranges.
    Within a range the next match follows from a window over the rows
    after each event; an event whose key continues past its range takes
    the first match of the nearest later range that has one, when that
    match has the same key.  NULL keys match nothing.
    """
    spark = events.sparkSession
    ev = events.withColumn("__kind", F.lit(0)).withColumn("__mt", F.lit(None).cast("timestamp"))
    mt = matches.select(
        F.col(key), F.col(time), F.lit(1).alias("__kind"), F.col(time).alias("__mt")
    )
    both = ev.unionByName(mt, allowMissingColumns=True).where(F.col(key).isNotNull())
    positioned = range_sorted(both, [key, time, "__kind"], num_partitions)

    # Running minimum in reverse order: the frame grows by one row at a time,
    # so each range is processed in one pass (a frame reaching to the end of
    # the group would be recomputed for every row).  Events carry no match
    # time, so including the current row changes nothing for them.
    rest = (
        Window.partitionBy(_PID, key)
        .orderBy(F.col(_POS).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = positioned.withColumn("__next", F.min("__mt").over(rest))

    # First match of each range, then for every range the first match in any later range.
    n = positioned.rdd.getNumPartitions()
    firsts = positioned.where(F.col("__kind") == 1).groupBy(_PID).agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col("__mt").alias("t")), _POS).alias("__first")
    )
    later = Window.orderBy(F.col(_PID).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        spark.range(n)
        .select(F.col("id").cast("int").alias(_PID))
        .join(firsts, _PID, "left")
        .select(_PID, F.last("__first", ignorenulls=True).over(later).alias("__carry"))
    )
    joined = local.where(F.col("__kind") == 0).join(F.broadcast(carry), _PID, "left")
    carried = F.when(F.col("__carry.k") == F.col(key), F.col("__carry.t"))
    return joined.select(*events.columns, F.coalesce(F.col("__next"), carried).alias(name))
