"""Audit gaps, failure incidents and deposit status histories on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from martlet.plans import audit_jobs, deposit_jobs

A, B, C = audit_jobs.INVARIANTS


def at(hour: int, minute: int = 0, second: float = 0) -> dt.datetime:
    return dt.datetime(2025, 5, 1, hour) + dt.timedelta(minutes=minute, seconds=second)


def test_missing_rows_of_interrupted_runs(spark):
    rows = [
        (at(8), A), (at(8, 0, 1), B), (at(8, 0, 2), C), (at(8, 0, 2), C),  # complete, one row repeated
        (at(9, 59, 58), A), (at(10, 0, 3), B),  # one run across the hour, exactly five seconds apart
        (at(10, 0, 8.1), A), (at(11), "other"), (None, A),
    ]
    found = audit_jobs.missing_audit_rows(spark.createDataFrame(rows, "audit_timestamp timestamp, check_name string"))
    assert sorted(map(tuple, found.collect())) == sorted([(C, at(9), 1), (B, at(10), 1), (C, at(10), 1)])


def test_incidents_end_with_the_next_pass(spark):
    rows = [
        (at(1), "a", "PASS"), (at(2), "a", "fail"), (at(2), "a", "PASS"), (at(3), "a", "ERROR"), (at(4), "a", " pass "),
        (at(5), "a", "FAIL"), (at(3), "b", "FAIL"), (at(6), "b", None), (None, "b", "PASS"), (at(7), None, "PASS"),
    ]
    found = audit_jobs.failure_incidents(spark.createDataFrame(rows, "audit_timestamp timestamp, check_name string, status string"))
    assert sorted(map(tuple, found.collect())) == [("a", at(2), at(4), 2), ("a", at(5), None, 1), ("b", at(3), None, 1)]


def test_status_history_ignores_late_lower_versions(spark):
    rows = [
        (1, 1, at(1), "active"), (1, 2, at(2), " ACTIVE "), (1, 4, at(3), "matured"), (1, 3, at(4), "cancelled"),
        (1, 5, at(5), None), (1, 5, at(5), None), (1, 6, at(6), "active"), (2, 2, at(1), None), (2, 1, at(1), "active"),
    ]
    found = deposit_jobs.status_history(spark.createDataFrame(rows, "term_id long, version long, updated_at timestamp, status string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == [
        (1, "active", at(1), at(3)), (1, "matured", at(3), at(5)), (1, None, at(5), at(6)), (1, "active", at(6), None),
        (2, None, at(1), None),
    ]
