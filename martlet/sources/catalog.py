"""Finding tables in the catalog by name pattern and reading them as one."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.reshape import union_relations


def _like(pattern: str) -> re.Pattern:
    """Case-insensitive regex for a SQL ``LIKE`` pattern (``%`` any text, ``_`` one character)."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE | re.DOTALL)


def find_tables(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "") -> list[str]:
    """Qualified names ``schema.table`` of catalog tables matching the patterns.

    Matching is a case-insensitive ``LIKE`` on the schema and on the table
    name; tables whose name matches ``exclude`` are left out.  Only catalog
    metadata is read.
    """
    schema_re, table_re = _like(schema_pattern), _like(table_pattern)
    exclude_re = _like(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not table_re.match(t.name):
                continue
            if exclude_re is not None and exclude_re.match(t.name):
                continue
            found.append(f"{db.name}.{t.name}")
    return sorted(found)


def find_tables_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str = "") -> list[str]:
    """Tables of ``schema`` whose names start with ``prefix`` (case-insensitive)."""
    return find_tables(spark, schema, prefix + "%", exclude)


def scan_tables_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    source_column_name: str = "_source_relation",
) -> DataFrame:
    """Union all matching tables by column name, leading with the lower-cased table name."""
    names = find_tables(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations({n.lower(): spark.table(n) for n in names}, source_column_name=source_column_name)
