"""Jobs whose tasks hold whole call records take small parts of the table at a time."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from martlet import session
from martlet.plans import contact_jobs
from martlet.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture
def many_parts(sf001, tmp_path, monkeypatch):
    """The call records in 12 parts, of which a task may read one or two."""
    calls = pq.read_table(f"{sf001}/contact_raw.parquet")
    pq.write_table(calls, tmp_path / "contact_raw.parquet", row_group_size=3000)
    monkeypatch.setattr(session, "_SCAN_BYTES", "64k")
    return str(tmp_path)


def test_validation_sorts_a_small_part_in_each_task(spark, many_parts):
    contact_jobs.validate_raw_contacts(spark, many_parts, warehouse=f"{many_parts}/tables")
    assert len(spark.table("contacts_validated").inputFiles()) > 4


def test_distinct_contacts_are_stored_and_settings_come_back(spark, many_parts):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(name) for name in names]
    once = contact_jobs.dedupe_raw_contacts(spark, many_parts)
    assert [spark.conf.get(name) for name in names] == before
    assert "Aggregate" not in once._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows_of(once), rows_of(read_table(spark, many_parts, "contact_raw").distinct()))
