"""End-to-end behaviour: archives, sinks, audit history, increments, streams, sketches, plans."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlet.functions.columns import utc_date
from martlet.plans import archive_jobs, audit, audit_jobs, contact_jobs, deposit_jobs, incremental, landing_jobs, mart, mart_jobs
from martlet.sources import archives as arch
from martlet.sources.tables import read_table
from martlet.streaming import jobs as streaming
from tests.conftest import assert_same_rows


def _brute_force_archive_rows(root: str) -> list[tuple]:
    """Parse every archive with plain Python: preferred member, else fallback."""
    table = pq.read_table(f"{root}/contact_archives.parquet").to_pylist()
    first_seen = {}
    for row in sorted(table, key=lambda r: r["received_at"]):
        first_seen.setdefault(row["archive_name"], row)
    out = []
    for name, row in first_seen.items():
        outer = zipfile.ZipFile(io.BytesIO(row["content"]))
        if "bank-additional.zip" in outer.namelist():
            data = zipfile.ZipFile(io.BytesIO(outer.read("bank-additional.zip"))).read("bank-additional/bank-additional-full.csv")
        else:
            data = zipfile.ZipFile(io.BytesIO(outer.read("bank.zip"))).read("bank-full.csv")
        lines = list(csv.reader(io.StringIO(data.decode("utf-8"), newline=""), delimiter=";"))
        header = [h.strip().lower().replace(".", "_").replace(" ", "_") for h in lines[0]]
        for fields in lines[1:]:
            if not fields:
                continue
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            out.append((name, rec.get("age") and int(rec["age"]), rec.get("job"), rec.get("day_of_week"), rec.get("y")))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archive_ingest_matches_plain_parse(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    got = archive_jobs.ingest_contact_archives(spark, root, warehouse=str(tmp_path))
    rows = [tuple(r) for r in got.select("archive_name", "age", "job", "day_of_week", "y").collect()]
    assert_same_rows(rows, _brute_force_archive_rows(root))


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_archive_without_member_fails_and_redelivery_loads_once(spark):
    # Made-up archives for the test: a fallback-layout export and an empty one.
    csv_text = b'"age";"job";"balance";"day";"y"\r\n30;" technician";100;5;"yes"\r\n;"";;;"no"\r\n'
    good = _zip({"bank.zip": _zip({"bank-full.csv": csv_text}), "readme.txt": b"x"})
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    archives = spark.createDataFrame(
        [("a.zip", t0, good), ("a.zip", t0 + dt.timedelta(hours=1), good)],
        "archive_name string, received_at timestamp, content binary",
    )
    rows = arch.contacts_from_archives(archives).select("age", "job", "day_of_week", "y").collect()
    assert [tuple(r) for r in rows] == [(30, " technician", None, "yes"), (None, None, None, "no")]
    bad = spark.createDataFrame([("b.zip", t0, _zip({"notes.txt": b"x"}))], archives.schema)
    with pytest.raises(Exception, match="neither"):
        arch.contacts_from_archives(bad).collect()


def test_union_contact_layouts_columns(spark, sf001):
    out = archive_jobs.union_contact_layouts(spark, sf001)
    assert out.columns[0] == "_source_relation" and out.columns[-2:] == ["balance", "day"]
    assert out.count() == len(_brute_force_archive_rows(sf001))


def test_audit_log_keeps_history_across_catalog_loss(spark, tmp_path):
    kpis = mart.build_customer_kpis(spark.createDataFrame([(1, 20, "yes")], "client_ref bigint, age bigint, y string"))
    log = str(tmp_path / "log")
    first = audit.audit_customer_kpis(kpis, log, "2025-12-29 00:00:00", table="auditdb.log_a")
    assert first.count() == 3
    spark.sql("DROP TABLE auditdb.log_a")               # a new session would not know the table
    audit.audit_customer_kpis(kpis, log, "2025-12-30 00:00:00", table="auditdb.log_a")
    stored = spark.table("auditdb.log_a")
    assert stored.count() == 6
    assert stored.where(F.col("status") == "PASS").count() == 6


def test_incremental_kpis_equal_full_build_and_replay_is_noop(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "contact_raw")
    store = str(tmp_path / "kpis")
    early = raw.where(incremental.export_date() < "2025-08-01")
    incremental.upsert_customer_kpis(early, store)
    merged = incremental.upsert_customer_kpis(raw, store)
    replay = incremental.upsert_customer_kpis(raw, store)
    full = mart.build_customer_kpis(raw)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert replay.exceptAll(merged).count() == 0
    log = incremental.merged_batches(spark, store)
    assert log.count() == log.select("batch").distinct().count() == raw.select(incremental.export_date()).distinct().count()


def test_current_deposits_upsert_equals_latest_versions(spark, odd, tmp_path):
    feed = read_table(spark, odd, "deposit_terms")
    store = str(tmp_path / "dep")
    got = incremental.upsert_current_deposits(feed, store)
    expected = deposit_jobs.deduplicate_deposit_terms(spark, odd)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    older = feed.where(utc_date("updated_at") < dt.date(2025, 6, 1))
    again = incremental.upsert_current_deposits(older.union(feed), store)
    assert again.exceptAll(got).count() == 0


def test_stream_restart_resumes_without_double_counting(spark, sf001, tmp_path):
    source = pq.read_table(f"{sf001}/contact_raw.parquet")
    table_dir = tmp_path / "tables" / "contact_raw.parquet"
    table_dir.mkdir(parents=True)
    parts = [source.slice(i * 12000, 12000) for i in range(3)]
    for i in range(2):
        pq.write_table(parts[i], table_dir / f"part-{i}.parquet")
    folder = str(tmp_path / "stream")
    tables = str(tmp_path / "tables")
    streaming.stream_customer_kpis(spark, tables, folder=folder, files_per_trigger=1)
    pq.write_table(parts[2], table_dir / "part-2.parquet")
    done = streaming.stream_customer_kpis(spark, tables, folder=folder, files_per_trigger=1)
    again = streaming.stream_customer_kpis(spark, tables, folder=folder, files_per_trigger=1)
    full = mart_jobs.customer_kpis_frame(spark, sf001)
    assert done.exceptAll(full).count() == 0 and full.exceptAll(done).count() == 0
    assert again.exceptAll(done).count() == 0 and done.exceptAll(again).count() == 0


def test_stream_hit_counts_ignore_resent_hits(spark, odd):
    counts = streaming.stream_landing_host_counts(spark, odd)
    hits = read_table(spark, odd, "landing_hits")
    assert counts.agg(F.sum("hits")).first()[0] == hits.select("hit_id").distinct().count()


def test_sketches_within_five_percent(spark, sf001):
    est = {r[0]: r[1] for r in contact_jobs.approx_distinct_clients(spark, sf001).collect()}
    raw = read_table(spark, sf001, "contact_raw")
    month = F.trunc(utc_date("contacted_at"), "month")
    exact = {r[0]: r[1] for r in raw.groupBy(month).agg(F.count_distinct("client_ref")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    visitors = {r[0]: r[1] for r in landing_jobs.approx_daily_visitors(spark, sf001).collect()}
    hits = read_table(spark, sf001, "landing_hits")
    exact_v = {r[0]: r[1] for r in hits.groupBy(utc_date("hit_at")).agg(F.count_distinct("client_ref")).collect()}
    assert all(abs(visitors[k] - exact_v[k]) <= 0.05 * max(exact_v[k], 1) for k in exact_v)


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    q = {r.customer_segment: r for r in contact_jobs.approx_duration_quantiles(spark, sf001).collect()}
    seg = mart.segment_by_age(read_table(spark, sf001, "contact_raw")).where(F.col("duration").isNotNull())
    for name, row in q.items():
        values = sorted(r[0] for r in seg.where(F.col("customer_segment") == name).select("duration").collect())
        n = len(values)
        for p, est in ((0.5, row.p50_duration), (0.9, row.p90_duration)):
            ranks = [i for i, v in enumerate(values, start=1) if v == est]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_validation_splits_every_row(spark, odd, tmp_path):
    rejected = contact_jobs.validate_raw_contacts(spark, odd, warehouse=str(tmp_path))
    valid = spark.table("contacts_validated")
    assert rejected.count() + valid.count() == read_table(spark, odd, "contact_raw").count()
    assert valid.where(F.col("age").isNull() | F.col("y").isNull()).count() == 0


def test_nightly_run_reports_each_output_and_rerun_is_stable(spark, sf001, tmp_path):
    first = {r.dataset: r.row_count for r in archive_jobs.nightly_mart_run(spark, sf001, warehouse=str(tmp_path)).collect()}
    second = {r.dataset: r.row_count for r in archive_jobs.nightly_mart_run(spark, sf001, warehouse=str(tmp_path)).collect()}
    assert first == second and first["audit_rows_appended"] == 3 and len(first) == 12
    assert first["raw_contacts"] == first["customer_kpis"] == len(_brute_force_archive_rows(sf001))
    log = spark.read.parquet(str(tmp_path / "data_quality_audits"))
    assert log.count() == read_table(spark, sf001, "quality_audits").count() + 6


def test_plans_push_filters_and_stay_in_the_jvm(spark, sf001):
    missing_ref = contact_jobs.check_not_null(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(client_ref)" in missing_ref
    bad_age = contact_jobs.check_accepted_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(LessThan(age,17),GreaterThan(age,100))]" in bad_age
    trend = audit_jobs.audit_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(audit_timestamp," in trend
    for job in (mart_jobs.segment_kpis, contact_jobs.dedupe_raw_contacts, deposit_jobs.check_deposit_ranges,
                landing_jobs.campaign_traffic_by_source):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "MapInPandas" not in plan
    pruned = contact_jobs.flag_conversions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,source_line:bigint,y:string>" in pruned


def test_read_delimited_keeps_text_and_infers_types(spark, tmp_path):
    # Made-up export lines for the test, with a dotted header and a blank-padded value.
    path = tmp_path / "export.csv"
    path.write_text('"age";"job";"emp.var.rate";"y"\r\n30;" admin.";1.1;"yes"\r\n;"";-0.5;"no"\r\n')
    from martlet.operators.reshape import normalize_column_names
    from martlet.sources.delimited import read_delimited

    df = normalize_column_names(read_delimited(spark, str(path)))
    assert df.columns == ["age", "job", "emp_var_rate", "y"]
    assert dict(df.dtypes)["age"] == "bigint" and dict(df.dtypes)["emp_var_rate"] == "double"
    assert [tuple(r) for r in df.collect()] == [(30, " admin.", 1.1, "yes"), (None, None, -0.5, "no")]


def test_archives_read_from_files(spark, sf001, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    for row in pq.read_table(f"{sf001}/contact_archives.parquet").to_pylist():
        (folder / os.path.basename(row["archive_name"])).write_bytes(row["content"])
    files = arch.read_archive_files(spark, str(folder))
    assert files.columns == ["archive_name", "received_at", "content"]
    assert arch.contacts_from_archives(files).count() == len(_brute_force_archive_rows(sf001))


def test_validation_when_every_row_is_rejected(spark, tmp_path):
    from martlet.plans.validation import split_valid

    raw = spark.createDataFrame([("f", 2, None, "yes"), ("f", 3, 40, None)], "source_file string, source_line bigint, age bigint, y string")
    rejected = sorted(tuple(r) for r in split_valid(raw, str(tmp_path)).collect())
    assert rejected == [("f", 2, "missing_age"), ("f", 3, "missing_y")]
    assert spark.table("contacts_validated").count() == 0
    assert spark.table("contacts_validated").columns == raw.columns


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_row_id_mart_ids_dense_and_rows_match(spark, request, folder, tmp_path):
    from tests.conftest import duck

    root = request.getfixturevalue(folder)
    out = mart_jobs.build_customer_kpis_row_ids(spark, root, warehouse=str(tmp_path))
    rows = out.collect()
    assert sorted(r.customer_id for r in rows) == list(range(1, len(rows) + 1))
    expected = duck(root).execute(
        """
        SELECT CAST(CASE WHEN lower(y) IN ('yes', 'y', '1', 'true', 't') THEN 1 ELSE 0 END AS BIGINT),
               CAST(1 AS BIGINT),
               CAST(CASE WHEN lower(y) IN ('yes', 'y', '1', 'true', 't') THEN 1 ELSE 0 END AS DOUBLE),
               CASE WHEN age < 30 THEN 'young' WHEN age <= 50 THEN 'adult' ELSE 'senior' END
        FROM contact_raw
        """
    ).fetchall()
    assert_same_rows([tuple(r)[1:] for r in rows], expected)


def test_hit_stream_dedupes_across_files_and_restarts(spark, odd, tmp_path):
    hits = pq.read_table(f"{odd}/landing_hits.parquet")
    n = hits.num_rows
    table_dir = tmp_path / "tables" / "landing_hits.parquet"
    table_dir.mkdir(parents=True)
    # The first half of the rows again as a late file: every hit in it is a resend.
    pieces = [hits.slice(0, n // 2), hits.slice(n // 2, n - n // 2), hits.slice(0, n // 2)]
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "stream")
    pq.write_table(pieces[0], table_dir / "part-0.parquet")
    streaming.stream_landing_host_counts(spark, tables, folder=folder, files_per_trigger=1)
    pq.write_table(pieces[1], table_dir / "part-1.parquet")
    pq.write_table(pieces[2], table_dir / "part-2.parquet")
    done = streaming.stream_landing_host_counts(spark, tables, folder=folder, files_per_trigger=1)
    expected = streaming.stream_landing_host_counts(spark, odd, folder=str(tmp_path / "once"))
    assert done.exceptAll(expected).count() == 0 and expected.exceptAll(done).count() == 0


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_no_python_outside_archive_unpacking(spark, sf001, tmp_path):
    from martlet.jobs import all_jobs

    archive_jobs_names = {"ingest_contact_archives", "union_contact_layouts", "nightly_mart_run"}
    for name, job in all_jobs().items():
        if name in archive_jobs_names or name.startswith("stream_"):
            continue
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), name
    unpack = archive_jobs.union_contact_layouts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in unpack or "MapInPandas" in unpack


def test_audit_trend_stream_restart_counts_each_row_once(spark, odd, tmp_path):
    audits = pq.read_table(f"{odd}/quality_audits.parquet")
    n = audits.num_rows
    table_dir = tmp_path / "tables" / "quality_audits.parquet"
    table_dir.mkdir(parents=True)
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "stream")
    pq.write_table(audits.slice(0, n // 3), table_dir / "part-0.parquet")
    streaming.stream_audit_trend(spark, tables, folder=folder, files_per_trigger=1)
    pq.write_table(audits.slice(n // 3, n - n // 3), table_dir / "part-1.parquet")
    done = streaming.stream_audit_trend(spark, tables, folder=folder, files_per_trigger=1)
    again = streaming.stream_audit_trend(spark, tables, folder=folder, files_per_trigger=1)
    expected = read_table(spark, odd, "quality_audits").where(F.col("audit_timestamp").isNotNull())
    assert done.agg(F.sum("daily_checks")).first()[0] == expected.count()
    assert again.exceptAll(done).count() == 0 and done.exceptAll(again).count() == 0


def test_listing_without_a_jvm_gateway(tmp_path):
    from martlet.sources import fs

    class NoGateway:
        sparkContext = None

    (tmp_path / "v1").mkdir()
    (tmp_path / "v2").mkdir()
    (tmp_path / "file.txt").write_text("x")
    assert fs.list_subdirs(NoGateway(), str(tmp_path)) == ["v1", "v2"]
    assert fs.exists(NoGateway(), f"file:{tmp_path}/file.txt")
    assert not fs.exists(NoGateway(), str(tmp_path / "missing"))
    assert fs.list_subdirs(NoGateway(), str(tmp_path / "missing")) == []


def test_late_rows_of_merged_dates_count(spark, tmp_path):
    columns = "source_file string, client_ref long, age long, y string"
    first = [("d/2025-05-01/a.csv", 1, 30, "yes"), ("d/2025-05-02/a.csv", 2, 30, "no")]
    late = [("d/2025-05-01/b.csv", 1, 30, "no"), ("d/2025-05-01/b.csv", 3, 60, "yes")]
    store = str(tmp_path / "kpis")
    incremental.upsert_customer_kpis(spark.createDataFrame(first, columns), store)
    got = incremental.upsert_customer_kpis(spark.createDataFrame(first + late, columns), store)
    assert sorted((r.customer_id, r.successful_contacts_count, r.total_contacts) for r in got.collect()) == [(1, 1, 2), (2, 0, 1), (3, 1, 1)]
    with pytest.raises(ValueError, match="2025-05-01"):
        incremental.upsert_customer_kpis(spark.createDataFrame(first, columns), store)


def test_newer_version_on_a_merged_date_wins(spark, tmp_path):
    columns, day, store = "term_id long, version long, updated_at timestamp", dt.datetime(2025, 5, 1, 9), str(tmp_path / "dep")
    incremental.upsert_current_deposits(spark.createDataFrame([(7, 1, day)], columns), store)
    got = incremental.upsert_current_deposits(spark.createDataFrame([(7, 1, day), (7, 2, day)], columns), store)
    assert [(r.term_id, r.version) for r in got.collect()] == [(7, 2)]


def _archive(lines: list[str], start: bytes = b"") -> bytes:
    data = start + "\n".join(lines).encode()
    return _zip({"bank-additional.zip": _zip({"bank-additional/bank-additional-full.csv": data})})


def test_archives_with_equal_times_marks_and_bad_lines(spark):
    from martlet.sources import archives

    now = dt.datetime(2025, 5, 1)
    table = lambda rows: spark.createDataFrame(rows, "archive_name string, received_at timestamp, content binary")
    good = _archive(['"age";"job";"y"', '41;"a; b";"yes"', ';"";"no"'], b"\xef\xbb\xbf")
    got = archives.contacts_from_archives(table([("a.zip", now, good), ("a.zip", now, good)])).select("age", "job", "y").collect()
    assert sorted(map(tuple, got), key=str) == [(41, "a; b", "yes"), (None, None, "no")]
    for bad in (['"age";"y"', '41;"yes";"extra"'], ['"job";"y"', '"x";"yes"']):
        with pytest.raises(Exception, match="Expected 2 columns|no column 'age'"):
            archives.contacts_from_archives(table([("b.zip", now, _archive(bad))])).collect()


def test_two_table_folders_keep_their_own_audit_log(spark, sf001, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(mart_jobs, "warehouse_dir", lambda spark, root: f"{tmp_path}/{os.path.basename(root)}")
    mart_jobs.audit_customer_kpis(spark, sf001).collect()
    expected = spark.read.parquet(f"{odd}/quality_audits.parquet").count() + 3
    mart_jobs.audit_customer_kpis(spark, odd).collect()
    assert spark.table(mart_jobs.AUDIT_LOG_TABLE).count() == expected
    mart_jobs.audit_customer_kpis(spark, odd).collect()
    assert spark.table(mart_jobs.AUDIT_LOG_TABLE).count() == expected + 3
