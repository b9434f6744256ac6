"""Jobs that start from the delivered contact archives, including the nightly run."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlet.operators.reshape import normalize_column_names, union_relations
from martlet.plans import audit, mart
from martlet.plans.mart_jobs import AUDIT_LOG_TABLE, SEASON_AS_OF, audit_log_path, report_frames
from martlet.session import shared_dir, warehouse_dir
from martlet.sources import archives as arch
from martlet.sources import sinks
from martlet.sources.delimited import read_delimited
from martlet.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_contact_archives(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the delivered archives into table ``raw_contacts``, replacing it.

    The number of loaded rows is counted while writing and logged.  Returns
    the stored rows.
    """
    location = warehouse or warehouse_dir(spark, root)
    contacts = arch.contacts_from_archives(read_table(spark, root, "contact_archives"))
    written = sinks.replace_table(contacts, location, "raw_contacts")
    log.info("loaded %d contacts into %s", written.rows, written.path)
    return spark.read.parquet(written.path)


def load_contact_exports(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Load the dialer's delimited exports below ``folder`` into table ``raw_contacts``, replacing it.

    Column types follow from the values of all files, column names are
    normalized, and ``source_file`` is a file's path below ``folder``.  A line
    with another number of fields than its header stops the load and leaves
    the table as it was.  The number of loaded rows is logged.  Returns the
    stored rows.
    """
    contacts = normalize_column_names(read_delimited(spark, folder, below=folder))
    written = sinks.replace_table(contacts, location, "raw_contacts")
    log.info("loaded %d contacts into %s", written.rows, written.path)
    return spark.read.parquet(written.path)


def union_contact_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of both export layouts in one table, by column name, tagged by layout.

    The unpacked lines are checkpointed once, so each archive is unzipped
    once although both layout relations read them.
    """
    shared_dir(spark)
    unpacked = arch.unpack_archives(read_table(spark, root, "contact_archives")).checkpoint(eager=True)
    relations = {layout: arch.layout_rows(unpacked, layout, keep=()) for layout in arch.LAYOUTS}
    return union_relations(relations, source_column_name="_source_relation")


NIGHTLY_RESULT_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())]
)


def nightly_mart_run(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | str | None = SEASON_AS_OF,
    warehouse: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """The daily run: ingest, stage, build, test, audit, export.

    Steps run in order and an error stops the later ones.  The raw table and
    the mart are replaced as whole new versions in the pipeline's database
    (``bank_marketing_dm``, beside the audit log); the six checks are stored;
    three audit rows are appended to the log (which starts from the
    delivered audit history); the nine reports, audit reports included, are
    exported from the mart and that log.
    The archives carry no client key, so each contact gets its own customer
    number.  Returns ``(dataset, row_count)`` per output.
    """
    location = warehouse or warehouse_dir(spark, root)
    database = AUDIT_LOG_TABLE.split(".")[0]
    tables = f"{location}/{database}"
    contacts = arch.contacts_from_archives(read_table(spark, root, "contact_archives"))
    raw = sinks.replace_table(contacts, tables, "raw_contacts", f"{database}.raw_contacts")
    stored_raw = spark.read.parquet(raw.path)

    staged = mart.stage_contacts(stored_raw, id_column=None)
    staged.createOrReplaceTempView("stg_bank_marketing")  # of this run's table, whose files never change
    built = sinks.replace_table(
        mart.customer_kpis(staged, ids_unique=True), tables, "customer_kpis", f"{database}.customer_kpis"
    )
    kpis = spark.read.parquet(built.path)

    sinks.replace_table(
        audit.test_customer_kpis(kpis), tables, "customer_kpis_test_results", f"{database}.customer_kpis_test_results"
    )
    log_path = audit_log_path(spark, root, location)
    appended = audit.audit_customer_kpis(kpis, log_path, as_of, AUDIT_LOG_TABLE)
    appended_rows = len(appended.collect())

    audits = spark.read.parquet(log_path)
    exported = sinks.export_reports(
        spark, report_frames(kpis, audits, as_of), reports_dir or f"{location}/nightly_reports"
    ).collect()
    failed = [r for r in exported if r["status"] != "ok"]
    if failed:
        raise RuntimeError(f"report export failed: {failed[0]['report']}: {failed[0]['error']}")

    results = [("raw_contacts", raw.rows), ("customer_kpis", built.rows), ("audit_rows_appended", appended_rows)]
    results += [(r["report"], r["rows"]) for r in exported]
    return spark.createDataFrame(results, NIGHTLY_RESULT_SCHEMA)
