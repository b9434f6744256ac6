"""The campaign tables and their schemas.

The jobs read six tables: raw call records (``contact_raw``), delivered ZIP
archives of dialer exports (``contact_archives``), the data-quality audit log
(``quality_audits``), landing-page visits (``landing_hits``), the change feed
of term deposits (``deposit_terms``) and the branch reference table
(``branches``).  Batch reads let Parquet supply the schema; streaming reads
use the explicit schemas below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 20 contact attributes in export order, with their types.
CONTACT_ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("age", T.LongType()),
    ("job", T.StringType()),
    ("marital", T.StringType()),
    ("education", T.StringType()),
    ("default", T.StringType()),
    ("housing", T.StringType()),
    ("loan", T.StringType()),
    ("contact", T.StringType()),
    ("month", T.StringType()),
    ("day_of_week", T.StringType()),
    ("duration", T.LongType()),
    ("campaign", T.LongType()),
    ("pdays", T.LongType()),
    ("previous", T.LongType()),
    ("poutcome", T.StringType()),
    ("emp_var_rate", T.DoubleType()),
    ("cons_price_idx", T.DoubleType()),
    ("cons_conf_idx", T.DoubleType()),
    ("euribor3m", T.DoubleType()),
    ("nr_employed", T.DoubleType()),
]
ATTRIBUTE_NAMES = [name for name, _ in CONTACT_ATTRIBUTES]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTACT_RAW_SCHEMA = _schema(
    [
        ("source_file", T.StringType()),
        ("source_line", T.LongType()),
        ("client_ref", T.LongType()),
        ("contacted_at", T.TimestampType()),
        *CONTACT_ATTRIBUTES,
        ("y", T.StringType()),
    ]
)

CONTACT_ARCHIVES_SCHEMA = _schema(
    [("archive_name", T.StringType()), ("received_at", T.TimestampType()), ("content", T.BinaryType())]
)

AUDIT_LOG_SCHEMA = _schema(
    [
        ("audit_timestamp", T.TimestampType()),
        ("check_name", T.StringType()),
        ("status", T.StringType()),
        ("details", T.StringType()),
    ]
)

LANDING_HITS_SCHEMA = _schema(
    [
        ("hit_id", T.LongType()),
        ("client_ref", T.LongType()),
        ("hit_at", T.TimestampType()),
        ("url", T.StringType()),
        ("referrer", T.StringType()),
    ]
)

DEPOSIT_TERMS_SCHEMA = _schema(
    [
        ("term_id", T.LongType()),
        ("version", T.LongType()),
        ("client_ref", T.LongType()),
        ("branch_id", T.LongType()),
        ("product", T.StringType()),
        ("opened_on", T.DateType()),
        ("matures_on", T.DateType()),
        ("amount", T.DoubleType()),
        ("rate_pct", T.DoubleType()),
        ("bonus", T.DoubleType()),
        ("fee", T.DoubleType()),
        ("status", T.StringType()),
        ("holder_lat", T.DoubleType()),
        ("holder_lon", T.DoubleType()),
        ("updated_at", T.TimestampType()),
    ]
)

BRANCHES_SCHEMA = _schema(
    [
        ("branch_id", T.LongType()),
        ("branch_code", T.StringType()),
        ("city", T.StringType()),
        ("region", T.StringType()),
        ("lat", T.DoubleType()),
        ("lon", T.DoubleType()),
        ("opened_on", T.DateType()),
        ("is_open", T.BooleanType()),
    ]
)

SCHEMAS = {
    "contact_raw": CONTACT_RAW_SCHEMA,
    "contact_archives": CONTACT_ARCHIVES_SCHEMA,
    "quality_audits": AUDIT_LOG_SCHEMA,
    "landing_hits": LANDING_HITS_SCHEMA,
    "deposit_terms": DEPOSIT_TERMS_SCHEMA,
    "branches": BRANCHES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of Parquet tables)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of arriving Parquet files.

    The schema is explicit, as a file stream requires.  The table may be a
    single file or a folder of part files; new files that appear in it are
    picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob with a one-letter class names the table itself, whether it is a
    # single file or a folder, without matching sibling tables.
    path = table_path(root, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
