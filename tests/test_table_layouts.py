"""Tables as single files, folders of part files, and files with wrong columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cyclekit.functions.dates import seconds_between
from cyclekit.functions.geo import haversine_km
from cyclekit.plans import cleaning, profiles
from cyclekit.sources.tables import read_table
from cyclekit.streaming import jobs


def test_streams_read_folders_and_resume(spark, small, tmp_path):
    read_table(spark, small, "london_journeys").repartition(3).write.parquet(f"{tmp_path}/london_journeys.parquet")
    rows = read_table(spark, small, "london_journeys").count()
    assert jobs.london_journeys_incremental_load(spark, str(tmp_path)).count() == rows
    assert jobs.london_journeys_incremental_load(spark, str(tmp_path)).count() == rows  # nothing new
    read_table(spark, small, "london_journeys").limit(5).coalesce(1).write.mode("append").parquet(
        f"{tmp_path}/london_journeys.parquet")
    assert jobs.london_journeys_incremental_load(spark, str(tmp_path)).count() == rows + 5


@pytest.mark.parametrize(("table", "job"), [
    ("calendar_days", cleaning.calendar_days_clean), ("london_holidays", cleaning.london_holidays_clean),
    ("washington_holidays", cleaning.washington_holidays_clean)])
def test_calendars_keep_further_columns(spark, small, tmp_path, table, job):
    raw = read_table(spark, small, table)
    raw.select(F.lit(7).alias("extra"), *reversed(raw.columns)).write.parquet(f"{tmp_path}/{table}.parquet")
    got, plain = job(spark, str(tmp_path)), job(spark, small)
    assert {r.extra for r in got.collect()} == {7}
    assert got.select(plain.columns).exceptAll(plain).count() == 0 and got.count() == plain.count()


@pytest.mark.parametrize(("table", "job"), [
    ("london_stations", cleaning.london_stations_clean), ("calendar_days", cleaning.calendar_days_clean),
    ("washington_terminals", cleaning.washington_terminals_clean)])
def test_wrong_columns_are_an_error(spark, small, tmp_path, table, job):
    raw = read_table(spark, small, table)
    wrongs = [("less", raw.drop(raw.columns[-1]))]
    if table != "calendar_days":  # may have further columns
        wrongs.append(("more", raw.withColumn("extra", F.lit(1))))
    for name, wrong in wrongs:
        wrong.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        with pytest.raises(ValueError, match="must have the columns"):
            job(spark, f"{tmp_path}/{name}")


def test_schema_report_follows_the_file(spark, small, tmp_path):
    raw = read_table(spark, small, "london_stations")
    raw.withColumn("docking_points", F.col("docking_points").cast("long")).write.parquet(f"{tmp_path}/london_stations.parquet")
    before, after = (profiles.schema_report_stations(spark, d).collect() for d in (small, str(tmp_path)))
    assert before != after


def test_unknown_coordinates_have_no_distance(spark):
    df = spark.createDataFrame([(51.5, None), (None, 51.5), (51.5, 51.5)], "a double, b double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.lit(0.0), F.col("b"), F.lit(0.0))).collect()]
    assert got == [None, None, 0.0]


def test_seconds_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.sql("select timestamp_ntz'2017-03-26 01:30:00' a, timestamp_ntz'2017-03-26 02:30:00' b")
        assert df.select(seconds_between("a", "b"), seconds_between("b", "a")).first() == (3600, -3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
