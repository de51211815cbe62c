"""Cleaning and profiling straight from delimited files. The rows are made up for the tests."""

from __future__ import annotations

import pytest

from cyclekit.plans.files import clean_tables, profile_file


def _write(folder, name, text):
    path = folder / f"{name}.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_calendar_keeps_further_columns_and_drops_incomplete_days(spark, tmp_path):
    path = _write(tmp_path, "calendar", "Date;DayOfWeek;WeekOfYear;Month;Season;Note\n"
                  "01/02/2017;Wednesday;5;2;Winter;a\n31/02/2017;Friday;5;2;Winter;b\n02/02/2017;;5;2;Winter;c\n;;;;;\n")
    got = {r.column_name: tuple(r)[2:] for r in clean_tables(spark, {"calendar_days": path}).collect()}
    assert list(got) and got["Note"] == (4, 1, 1, 0, 1)
    assert got["Date"] == (4, 1, 1, 0, 1) and got["DayOfWeek"] == (4, 1, 2, 0, 1)


def test_cleaning_an_empty_file_reports_its_columns(spark, tmp_path):
    path = _write(tmp_path, "holidays", "Date;Festivity\n")
    assert sorted(map(tuple, clean_tables(spark, {"london_holidays": path}).collect())) == [
        ("london_holidays", "Date", 0, 0, 0, 0, 0), ("london_holidays", "Festivity", 0, 0, 0, 0, 0)]


def test_report_on_cleaning_reads_only_the_written_table(spark, tmp_path):
    path = _write(tmp_path, "holidays", "Date;Festivity\n01/01/2017;New Year\n")
    plan = clean_tables(spark, {"london_holidays": path})._jdf.queryExecution().executedPlan().toString()
    assert "FileScan csv" not in plan and plan.count("FileScan parquet") == 1


def test_wrong_column_count_is_an_error(spark, tmp_path):
    path = _write(tmp_path, "terminals", "a;b\nx;1\n")
    with pytest.raises(ValueError, match="5 columns"):
        clean_tables(spark, {"washington_terminals": path})


def test_unknown_columns_get_the_narrowest_type_that_fits(spark, tmp_path):
    path = _write(tmp_path, "unknown", "i,l,d,day,time,flag,text,none,nan\n"
                  "1,3000000000,1.5,2017-01-31,2017-01-31 10:00:00,true,31/01/2017,,NaN\n"
                  "-2,4,1e3,2017-02-01,2017-01-31 10:00:00.5,FALSE,x y,, nan \n"
                  "1,4,NaN,,2017-02-01 00:00:00,true,\" x, y\",,7\n")
    rows = [tuple(r)[1:] for r in profile_file(spark, path, "unknown", ",").orderBy("position").collect()]
    assert rows == [
        (1, "i", "int", 3, 0, 2), (2, "l", "bigint", 3, 0, 2), (3, "d", "double", 3, 1, 3), (4, "day", "date", 3, 1, 2),
        (5, "time", "timestamp", 3, 0, 3), (6, "flag", "boolean", 3, 0, 2), (7, "text", "string", 3, 0, 3),
        (8, "none", "string", 3, 3, 0), (9, "nan", "double", 3, 2, 3)]


def test_file_with_only_a_header_still_lists_its_columns(spark, tmp_path):
    path = _write(tmp_path, "empty", "a,b\n")
    assert [tuple(r)[1:] for r in profile_file(spark, path, "e", ",").orderBy("position").collect()] == [
        (1, "a", "string", 0, 0, 0), (2, "b", "string", 0, 0, 0)]


def test_widest_value_decides_the_type(spark, tmp_path):
    path = _write(tmp_path, "mixed", "a,b,c,d,e,f\n1,3000000000,2017-01-31,true,NaN,99999999999999999999\n"
                  "3000000000,1.5,2017-01-31 10:00:00,1,x,1\n,,2017-02-30,,,\n")
    rows = [tuple(r)[2:] for r in profile_file(spark, path, "mixed", ",").orderBy("position").collect()]
    assert rows == [("a", "bigint", 3, 1, 2), ("b", "double", 3, 1, 2), ("c", "string", 3, 0, 3), ("d", "string", 3, 1, 2),
                    ("e", "string", 3, 2, 2), ("f", "double", 3, 1, 2)]


def test_profile_tells_the_type_of_a_value_once(spark, tmp_path):
    found = profile_file(spark, _write(tmp_path, "plain", "a,b\n1,x\n"), "plain", ",")
    assert found._jdf.queryExecution().optimizedPlan().toString().count(r"\A[+-]?[0-9]+\z") == 1
