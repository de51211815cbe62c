"""Estimated numbers of bikes per area against exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cyclekit.plans import docks
from tests.compare import duckdb_rows

EXACT_SQL = """
WITH areas AS (
  SELECT DockingStationID AS id, VillageLocality AS area FROM ({stations})
  QUALIFY row_number() OVER (PARTITION BY DockingStationID ORDER BY InstallationDate DESC NULLS LAST, Latitude DESC NULLS LAST) = 1),
rides AS (SELECT area, BikeId, StartDate FROM ({journeys}) LEFT JOIN areas ON id = StartStationId WHERE StartDate IS NOT NULL)
SELECT area, p.period, CAST(date_trunc(p.period, StartDate) AS DATE) AS start, count(DISTINCT BikeId)
FROM rides, (VALUES ('month'), ('year')) p(period) WHERE BikeId IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_estimates_come_from_daily_sketches_and_are_close(spark, root, which):
    from cyclekit.plans.cleaning import LONDON_JOURNEYS_CLEAN_SQL, LONDON_STATIONS_CLEAN_SQL
    sketches = docks.daily_area_sketches(spark, f"{root}/{which}")
    assert sketches.groupBy("area", "day").count().where("count > 1").count() == 0
    got = {(r.area, r.period, r.period_start): r.approx_bikes for r in docks.distinct_bikes(sketches).collect()}
    sql = EXACT_SQL.format(stations=LONDON_STATIONS_CLEAN_SQL, journeys=LONDON_JOURNEYS_CLEAN_SQL)
    exact = {row[:3]: row[3] for row in duckdb_rows(sql, f"{root}/{which}")[1]}
    assert got.keys() == exact.keys() and len(got) > 100
    assert all(abs(got[key] - n) <= 0.05 * n + 1 for key, n in exact.items())


def test_docked_levels_of_overlapping_stays(spark):
    day = docks.DAY
    stays = spark.createDataFrame([(1, 10, 3 * day), (1, 20, 30), (1, 30, 40), (1, 2 * day, 2 * day + 5), (2, 5, 6)], "station_id int, first long, end long")
    got = sorted(map(tuple, docks.docked_levels(stays).select("station_id", "first", "end", F.col("docked").cast("int")).collect()))
    assert got == [(1, 10, 20, 1), (1, 20, 30, 2), (1, 30, 40, 2), (1, 40, 2 * day, 1), (1, 2 * day, 2 * day + 5, 2),
                   (1, 2 * day + 5, 3 * day, 1), (2, 5, 6, 1)]
