"""The job registry and the command line."""

from __future__ import annotations

from martlet.__main__ import main
from martlet.jobs import all_jobs


def test_registry_holds_the_jobs():
    jobs = all_jobs()
    for name in ("segment_kpis", "nightly_mart_run", "stream_customer_kpis", "check_deposit_ranges", "url_host"):
        assert name in jobs
    assert "customer_kpis_frame" not in jobs and "report_frames" not in jobs
    assert all(job.__doc__ for job in jobs.values())


def test_list_command(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "segment_kpis" in out and "Report 1" in out


def test_run_command(spark, sf001, capsys):
    assert main(["kpi_violation_counts", sf001, "--show", "1"]) == 0
    assert "null_ids" in capsys.readouterr().out
