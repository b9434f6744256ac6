"""Delivered contact archives: ZIP files that contain a ZIP with a CSV export.

Spark cannot split or open a ZIP, so one Python step per archive opens the
outer and inner archive, picks the member (the preferred path first, then the
fallback) and streams it through Arrow's CSV reader.  Columns are found by
the file's header; a column that the file lacks is NULL.  Typing and
empty-field handling are Spark expressions afterwards.

A file without the columns ``age`` and ``y``, or a line with too many or too
few fields, is an error: loading the rest would lose data unnoticed.  Archives
that were delivered again (same name) are read once.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import names
from martlet.sources.tables import CONTACT_ATTRIBUTES

# Export layouts: (layout name, inner ZIP member, CSV path inside it), in
# order of preference.
LAYOUT_MEMBERS: list[tuple[str, str, str]] = [
    ("additional", "bank-additional.zip", "bank-additional/bank-additional-full.csv"),
    ("full", "bank.zip", "bank-full.csv"),
]

# Columns of the older export layout, with their types.
FULL_LAYOUT: list[tuple[str, T.DataType]] = [
    ("age", T.LongType()),
    ("job", T.StringType()),
    ("marital", T.StringType()),
    ("education", T.StringType()),
    ("default", T.StringType()),
    ("balance", T.LongType()),
    ("housing", T.StringType()),
    ("loan", T.StringType()),
    ("contact", T.StringType()),
    ("day", T.LongType()),
    ("month", T.StringType()),
    ("duration", T.LongType()),
    ("campaign", T.LongType()),
    ("pdays", T.LongType()),
    ("previous", T.LongType()),
    ("poutcome", T.StringType()),
    ("y", T.StringType()),
]

# Columns of the current export layout: the 20 attributes and the outcome.
ADDITIONAL_LAYOUT: list[tuple[str, T.DataType]] = [*CONTACT_ATTRIBUTES, ("y", T.StringType())]

LAYOUTS = {"additional": ADDITIONAL_LAYOUT, "full": FULL_LAYOUT}

# Every known column of either layout, in a fixed order: the current layout's
# columns, then those only the older layout has.
KNOWN_COLUMNS = [n for n, _ in ADDITIONAL_LAYOUT] + [
    n for n, _ in FULL_LAYOUT if n not in {m for m, _ in ADDITIONAL_LAYOUT}
]
REQUIRED_COLUMNS = ("age", "y")

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("fields", T.StructType([T.StructField(n, T.StringType()) for n in KNOWN_COLUMNS])),
    ]
)

# The unpacking function runs in executor Python workers; shipping this
# module's code (and the name rule it uses) with the task means executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(names)


def _open_member(name: str, content: bytes, members: Sequence[tuple[str, str, str]]) -> tuple[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as outer:
        names = set(outer.namelist())
        for layout, inner_name, csv_path in members:
            if inner_name not in names:
                continue
            with zipfile.ZipFile(io.BytesIO(outer.read(inner_name))) as inner:
                if csv_path in inner.namelist():
                    return layout, inner.read(csv_path)
    wanted = " or ".join(f"{i}/{c}" for _, i, c in members)
    raise ValueError(f"archive {name!r} holds neither {wanted}")


def _header(name: str, data: bytes) -> list[str]:
    first = data.split(b"\n", 1)[0].decode("utf-8").strip("\r")
    header = [names.normalized_name(h.strip('"')) for h in first.split(";")]
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"archive {name!r}: the export has no column {missing[0]!r}")
    return header


def _unpack_batches(batches: Iterator[pa.RecordBatch], members=tuple(LAYOUT_MEMBERS)) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("archive_name").to_pylist(), batch.column("content")):
            layout, data = _open_member(name, content.as_py(), members)
            data = data.removeprefix(b"\xef\xbb\xbf")  # byte-order mark
            header = _header(name, data)
            lines = pacsv.open_csv(
                io.BytesIO(data),
                read_options=pacsv.ReadOptions(column_names=header, skip_rows=1, use_threads=False),
                parse_options=pacsv.ParseOptions(delimiter=";", newlines_in_values=True),
                convert_options=pacsv.ConvertOptions(column_types=dict.fromkeys(header, pa.string())),
            )
            for part in lines:
                n = part.num_rows
                fields = [part.column(header.index(c)) if c in header else pa.nulls(n, pa.string()) for c in KNOWN_COLUMNS]
                columns = [pa.array([name] * n), pa.array([layout] * n), pa.StructArray.from_arrays(fields, KNOWN_COLUMNS)]
                yield pa.RecordBatch.from_arrays(columns, ["archive_name", "layout", "fields"])


def read_archive_files(spark, path: str, pattern: str = "*.zip") -> DataFrame:
    """Archives stored as files: ``archive_name`` (file path), ``received_at``, ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path)
    return files.select(
        F.col("path").alias("archive_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content"),
    )


def distinct_archives(archives: DataFrame) -> DataFrame:
    """``archive_name`` and ``content`` of one delivery per name, the earliest received.

    The shuffle by name also spreads the archives over the tasks that unpack them.
    """
    return archives.groupBy("archive_name").agg(F.min_by("content", "received_at").alias("content"))


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per CSV data line: archive name, layout and the raw fields by column name."""
    return distinct_archives(archives).mapInArrow(_unpack_batches, UNPACKED_SCHEMA)


def _typed_fields(layout: Sequence[tuple[str, T.DataType]]) -> list[Column]:
    cols = []
    for name, dtype in layout:
        raw = F.nullif(F.col("fields").getField(name), F.lit(""))
        cols.append((raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)).alias(name))
    return cols


def layout_rows(unpacked: DataFrame, layout: str, keep: Sequence[str] = ("archive_name",)) -> DataFrame:
    """Typed rows of one export layout, columns named by the normalized header.

    Empty fields are NULL; text is kept exactly; numbers that do not parse
    are NULL.
    """
    rows = unpacked.where(F.col("layout") == layout)
    return rows.select(*keep, *_typed_fields(LAYOUTS[layout]))


def contacts_from_archives(archives: DataFrame) -> DataFrame:
    """Raw contacts from delivered archives: the archive name, 20 attributes and ``y``.

    Columns are matched by normalized header name, so lines of the older
    layout get NULL for the columns they lack (``day_of_week`` and the
    economic indicators) and their ``balance`` and ``day`` are left out.
    Each archive is unpacked once.
    """
    return unpack_archives(archives).select("archive_name", *_typed_fields(ADDITIONAL_LAYOUT))
