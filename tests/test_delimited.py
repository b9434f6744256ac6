"""Delimited exports: quoted line breaks, types from all values, strict field counts."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans import archive_jobs
from martlet.sources import delimited
from martlet.sources.delimited import read_delimited

# Made-up export lines for the test.
FIRST = (
    'n;text;w.x;at;code;blank;"day"\n'
    '1;"a;""b""\r\nc\\ ";1.5;2025-01-01T00:00:00.123456Z;"007";"";2025-01-01\n'
    '-22;" 1 ";2;;1;;\n'
)
SECOND = 'n;text;w.x;at;code;blank;"day"\r\n9000000000;"ü\n";1.0E-5;2025-06-01T12:00:00.000000Z;2;"";2024-02-29\r\n'


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "in" / "dialer 1+2").mkdir(parents=True)
    (tmp_path / "in" / "dialer 1+2" / "a.csv").write_text(FIRST, encoding="utf-8", newline="")
    (tmp_path / "in" / "b.csv").write_text(SECOND, encoding="utf-8", newline="")
    return tmp_path


def test_all_files_load_as_one_table_with_types(spark, exports):
    got = archive_jobs.load_contact_exports(spark, str(exports / "in"), str(exports / "tables"))
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string", "double", "timestamp", "string", "string", "date"]
    assert got.columns[3] == "w_x" and spark.table("raw_contacts").count() == 3
    rows = {r["n"]: tuple(r) for r in got.collect()}
    at, day = dt.datetime(2025, 1, 1, 0, 0, 0, 123456), dt.date(2025, 1, 1)
    assert rows[1] == ("dialer 1+2/a.csv", 1, 'a;"b"\r\nc\\ ', 1.5, at, "007", None, day)
    assert rows[-22][2:] == (" 1 ", 2.0, None, "1", None, None)
    assert rows[9_000_000_000][2:4] == ("ü\n", 1e-5)


@pytest.mark.parametrize("line", ["1;2;3;4;5;6;7;8", "1;2;3;4;5;6;7;", "1;2;3"])
def test_a_line_with_another_number_of_fields_stops_the_load(spark, exports, line):
    archive_jobs.load_contact_exports(spark, str(exports / "in"), str(exports / "tables"))
    (exports / "in" / "c.csv").write_text(f"{FIRST.splitlines()[0]}\n{line}\n")
    with pytest.raises(Exception, match="c.csv"):
        archive_jobs.load_contact_exports(spark, str(exports / "in"), str(exports / "tables"))
    assert spark.table("raw_contacts").count() == 3


def test_another_header_stops_the_load(spark, exports):
    (exports / "in" / "c.csv").write_text("n;text;other;at;code;blank;day\n1;2;3;4;5;6;7\n")
    with pytest.raises(Exception, match="c.csv"):
        read_delimited(spark, str(exports / "in"))


def test_all_values_are_tested_only_for_types_that_the_first_ones_allow(spark, monkeypatch):
    tested = []
    fitting = delimited._fitting
    monkeypatch.setattr(delimited, "_fitting", lambda rows, kinds: tested.append(kinds) or fitting(rows, kinds))
    monkeypatch.setattr(delimited, "FIRST_ROWS", 2)
    rows = spark.createDataFrame(
        [("1", "a", "1", None, None), ("2", "b", "2", None, None), ("3", "4", "2.5", "x", None), ("4", "5", "3", "6", None)],
        "whole string, text string, number string, late string, none string",
    ).coalesce(1)
    assert delimited.inferred_types(rows) == {"whole": "bigint", "number": "double"}
    assert tested[-1]["text"] == [] and tested[-1]["whole"] == ["bigint", "double"]
