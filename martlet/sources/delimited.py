"""Delimited text exports: quoted fields over several lines, strict field counts, types from the data.

Files are parsed once, as text.  The types then follow from one pass over the
stored values: a column whose values are all whole numbers, numbers or instants
gets that type, and anything else stays text exactly as it was written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.session import run_dir

# Forms of values by type, in the order in which they are tried.  Numbers with
# leading zeros or plus signs are codes, not numbers.
FORMS = {
    "bigint": r"^(?:0|-?[1-9][0-9]{0,18})$",
    "double": r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}
FIRST_ROWS = 1000


def _quoted(column: str) -> Column:
    return F.col(f"`{column.replace('`', '``')}`")


def read_text_fields(spark: SparkSession, paths: str | Sequence[str], sep: str = ";", below: str | None = None) -> DataFrame:
    """All fields as text, under the names in the files' headers.

    Fields may be in double quotes, with inner ones doubled, and then hold
    separators and line breaks.  Empty fields, quoted or not, are NULL; other
    text is kept exactly.  A line with more or fewer fields than its header,
    and a file with another header than the first, are errors.  With ``below``
    (a folder) a first column ``source_file`` gives each file's path below it.
    """
    options = {
        "header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST", "enforceSchema": False,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnPruning": False, "recursiveFileLookup": True,
    }
    paths = [paths] if isinstance(paths, str) else list(paths)
    header = spark.read.options(**options).csv(paths).schema
    rows = spark.read.options(**options).schema(T.StructType([T.StructField(f.name, T.StringType()) for f in header])).csv(paths)
    if below is None:
        return rows
    folder = f"{urlsplit(below).path.rstrip('/')}/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return rows.select(F.substring(path, F.instr(path, folder) + len(folder), F.length(path)).alias("source_file"), "*")


def _fitting(rows: DataFrame, kinds: dict[str, list[str]]) -> tuple[dict[str, list[str]], set[str]]:
    """Those of each column's ``kinds`` that all its values in ``rows`` have, and the columns with any values."""
    misfits = [
        F.count_if(~_quoted(name).rlike(FORMS[kind]) | (_quoted(name).isNotNull() & _quoted(name).try_cast(kind).isNull())).alias(f"{i} {kind}")
        for i, name in enumerate(kinds) for kind in kinds[name]
    ]
    filled = [F.count(_quoted(name)).alias(str(i)) for i, name in enumerate(kinds)]
    found = rows.agg(*filled, *misfits).first().asDict()
    fitting = {name: [kind for kind in kinds[name] if not found[f"{i} {kind}"]] for i, name in enumerate(kinds)}
    return fitting, {name for i, name in enumerate(kinds) if found[str(i)]}


def inferred_types(rows: DataFrame) -> dict[str, str]:
    """The type that all values of each text column have; columns of other texts, or of none, are left out.

    The first rows rule out most types, so the pass over all rows tests each
    value only for those that are still possible.
    """
    possible, _ = _fitting(rows.limit(FIRST_ROWS), {name: list(FORMS) for name in rows.columns})
    fitting, filled = _fitting(rows, possible)
    return {name: kinds[0] for name, kinds in fitting.items() if kinds and name in filled}


def read_delimited(
    spark: SparkSession, paths: str | Sequence[str], sep: str = ";", schema: T.StructType | None = None, below: str | None = None
) -> DataFrame:
    """Read header-led delimited text with types from ``schema`` or, without one, from all values.

    See ``read_text_fields`` for what the files may hold.  Without a schema
    the parsed fields are stored in the session's shared folder first, so the
    files are parsed once although the values are read twice.
    """
    rows = read_text_fields(spark, paths, sep, below)
    if schema is not None:
        types = {field.name: field.dataType.simpleString() for field in schema}
    else:
        path = f"{run_dir(spark, 'delimited')}/{uuid.uuid4().hex[:8]}"
        names = rows.columns
        rows.toDF(*(f"c{i}" for i in range(len(names)))).write.parquet(path)
        rows = spark.read.parquet(path).toDF(*names)
        types = inferred_types(rows)
    return rows.select(*(_quoted(name).cast(types.get(name, "string")).alias(name) for name in rows.columns))
