"""Mart and report semantics on hand-built marts: boundaries, NULLs, empty input."""

from __future__ import annotations

import datetime as dt

from martlet.plans import audit, mart

MART = "customer_id bigint, successful_contacts_count bigint, total_contacts bigint, conversion_rate double, customer_segment string"
AUDITS = "audit_timestamp timestamp, check_name string, status string, details string"


def _mart(spark, rows):
    return spark.createDataFrame(rows, MART)


def test_mart_with_repeated_contacts(spark):
    raw = spark.createDataFrame(
        [(1, 25, "yes"), (1, 25, "no"), (1, 35, "YES"), (2, 60, " yes"), (None, None, "t"), (None, 40, None)],
        "client_ref bigint, age bigint, y string",
    )
    rows = sorted((tuple(r) for r in mart.build_customer_kpis(raw).collect()), key=str)
    assert rows == sorted([
        (1, 1, 2, 0.5, "young"), (1, 1, 1, 1.0, "adult"), (2, 0, 1, 0.0, "senior"),
        (None, 1, 1, 1.0, "senior"), (None, 0, 1, 0.0, "adult"),
    ], key=str)
    one_per_row = mart.build_customer_kpis(raw, id_column=None).collect()
    assert sorted(r.customer_id for r in one_per_row) == [1, 2, 3, 4, 5, 6]
    assert all(r.total_contacts == 1 for r in one_per_row)


def test_null_rate_passes_range_check_but_is_a_violation(spark):
    kpis = _mart(spark, [(1, 0, 1, None, "adult"), (None, -1, 1, 2.0, "adult")])
    suite = {r.check_name: r.failures for r in audit.test_customer_kpis(kpis).collect()}
    assert suite["accepted_range_customer_kpis_conversion_rate"] == 1
    assert suite["not_null_customer_kpis_conversion_rate"] == 1
    counts = audit.kpi_violation_counts(kpis).first()
    assert tuple(counts) == (1, 2, 1)


def test_fewer_mart_rows_equals_two_table_check(spark):
    from martlet.operators import checks

    raw = spark.createDataFrame(
        [(1, 20, "yes"), (1, 21, "no"), (2, 40, "no"), (3, 45, "yes"), (None, 70, "no"), (None, 71, "no"), (4, 80, "y")],
        "client_ref bigint, age bigint, y string",
    )
    staged = mart.stage_contacts(raw)
    kpis = mart.customer_kpis(staged)
    expected = checks.check_fewer_rows_than(kpis, mart.segment_by_age(staged), ["customer_segment"])
    got = audit.fewer_mart_rows_than_staged(kpis)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) == [("adult", 2, 2, 1)]
