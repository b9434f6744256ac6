"""Reshaping and column-set operators: projections, blanks, renames, pivots, unions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.columns import row_digest
from martlet.functions.names import normalized_name


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name, turning spaces and dots into ``_``.

    Values are untouched.  Two names that become equal raise ``ValueError``.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def select_star(
    df: DataFrame,
    exclude: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
    alias: str | None = None,
) -> DataFrame:
    """All columns in order, less a case-insensitive exclusion list, optionally renamed.

    ``alias`` qualifies the source columns (for a DataFrame that is the
    product of a join).  Excluding every column yields a table without
    columns.
    """
    excluded = {e.lower() for e in exclude}
    kept = [c for c in df.columns if c.lower() not in excluded]
    src = df.alias(alias) if alias else df
    return src.select(*[F.col(f"{alias}.`{c}`" if alias else f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in kept])


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn ``''`` into NULL in string columns (all of them by default).

    Text made only of blanks is kept; other types pass through unchanged.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = strings if columns is None else {c for c in columns if c in strings}
    return df.select(
        *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns]
    )


def slugify(name: str) -> str:
    """Column-safe name: lower case, blanks and dashes to ``_``, other punctuation dropped.

    A leading digit gets a ``_`` prefix.
    """
    s = re.sub(r"[ -]+", "_", name.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    if re.match(r"[0-9]", s):
        s = "_" + s
    return s


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    then_value=1,
    else_value=0,
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    use_slugify: bool = False,
) -> DataFrame:
    """One conditional aggregate per value of ``column``, grouped by ``by``.

    Each new column aggregates ``then_value`` on rows where ``column cmp
    value`` holds and ``else_value`` elsewhere, so a group without a match
    gets the aggregate of ``else_value`` (0 for a count-like sum), never
    NULL.  Column names are ``prefix + value + suffix``, slugified on request.
    """
    funcs = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}
    if distinct:  # the least and greatest value are the same among distinct ones
        funcs |= {"sum": F.sum_distinct, "count": F.count_distinct, "avg": lambda c: F.sum_distinct(c) / F.count_distinct(c)}
    if agg not in funcs:
        raise ValueError(f"unsupported aggregate {agg!r}")
    ops = {"=": "__eq__", "!=": "__ne__", "<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__"}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    measures = []
    for v in values:
        matched = getattr(F.col(column), ops[cmp])(F.lit(v))
        cell = F.when(matched, F.lit(then_value)).otherwise(F.lit(else_value))
        measure = funcs[agg](cell)
        label = f"{prefix}{v}{suffix}"
        measures.append(measure.alias(slugify(label) if use_slugify else label))
    return df.groupBy(*by).agg(*measures)


def unpivot(
    df: DataFrame,
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and remaining column.

    ``exclude`` columns are kept as identifiers and ``remove`` columns are
    dropped, both matched case-insensitively.  The other columns are cast to
    ``cast_to`` and stacked; NULL values keep their rows.  One scan, no shuffle.
    """
    keep = {c.lower() for c in exclude}
    drop = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in keep]
    stacked = [c for c in df.columns if c.lower() not in keep and c.lower() not in drop]
    if not stacked:
        raise ValueError("no columns left to unpivot")
    cast = df.select(*[F.col(c) for c in ids], *[F.col(c).cast(cast_to).alias(c) for c in stacked])
    return cast.unpivot(ids, stacked, field_name, value_name)


def union_relations(
    relations: Sequence[DataFrame] | Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "_source_relation",
    where: str | Column | None = None,
) -> DataFrame:
    """Union tables by column name, filling absent columns with typed NULLs.

    Columns appear in order of first appearance, with the type of their first
    appearance unless ``column_override`` names another.  Names match
    case-insensitively.  ``include`` and ``exclude`` pick columns
    (case-insensitively, not both).  ``where`` filters each input before the
    union.  With a mapping of names, ``source_column_name`` (when not None)
    leads each row with the name of its input.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    items = list(relations.items()) if isinstance(relations, Mapping) else [(str(i), r) for i, r in enumerate(relations)]
    if not items:
        raise ValueError("no relations to union")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    display: dict[str, str] = {}
    for _, rel in items:
        for f in rel.schema.fields:
            key = f.name.lower()
            if inc and key not in inc:
                continue
            if key in exc:
                continue
            if key not in types:
                order.append(key)
                display[key] = f.name
                types[key] = override.get(key, f.dataType)
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, rel in items:
        filtered = rel if where is None else rel.where(where)
        present = {c.lower(): c for c in rel.columns}
        cols = []
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        for key in order:
            target = types[key]
            if key in present:
                cols.append(F.col(f"`{present[key]}`").cast(target).alias(display[key]))
            else:
                cols.append(F.lit(None).cast(target).alias(display[key]))
        parts.append(filtered.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_values(
    df: DataFrame,
    column: str,
    order_by: str = "frequency desc",
    max_records: int | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Distinct values of ``column`` (NULL included) as ``(value, frequency)``.

    Ordered by ``order_by`` (``frequency desc`` by default), ties broken by
    value ascending; ``max_records`` keeps only the first values.
    """
    src = df if where is None else df.where(where)
    counted = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    parts = order_by.split()
    key = parts[0]
    desc = len(parts) > 1 and parts[1].lower() == "desc"
    first = F.col(key).desc() if desc else F.col(key).asc()
    ordered = counted.orderBy(first, F.col("value").asc_nulls_first())
    return ordered.limit(max_records) if max_records else ordered


def select_distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``df.distinct().select(*columns)``, without shuffling and holding the other columns.

    They are compared by a digest, which takes a fraction of a wide row.
    """
    digest = row_digest(df.columns)
    selected = df.select(*columns, *digest)
    return selected.distinct().select(*selected.columns[: -len(digest)])
