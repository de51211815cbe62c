"""Results do not depend on how the input is split into files and partitions.

The raw tables are copied into several shuffled parquet files each; every job with a
reference SQL gives the same rows on the copy as on the original.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclekit.plans import bikes, cleaning, profiles, quality, stations, trips
from cyclekit.sources.schemas import RAW_TABLES

JOBS = [
    profiles.row_counts, profiles.null_counts_london_journeys, profiles.describe_london_stations,
    profiles.describe_london_journeys, profiles.distinct_counts_london_journeys,
    profiles.top_start_stations_london, profiles.top_end_stations_washington,
    profiles.festivity_counts_washington, profiles.missing_counts_calendar_stages,
    cleaning.london_journeys_clean, cleaning.calendar_days_clean,
    trips.daily_trips_calendar, trips.holiday_vs_workday_demand, trips.rolling_7day_trips,
    trips.duration_percentiles, trips.duration_stats_by_member_type, trips.monthly_trips_trend,
    stations.station_daily_flow, stations.top_routes_london, stations.monthly_station_rank,
    stations.station_utilisation, stations.nearest_station, stations.orphan_station_references,
    bikes.london_journeys_dedup, bikes.bike_relocations, bikes.bike_idle_gaps,
    quality.trip_record_checks,
]


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def split_copy(spark, root):
    source = f"{root}/sf0.01"
    target = tempfile.mkdtemp(prefix="cyclekit-split-")
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{t}.parquet")
        df.repartition(5, F.rand(7)).write.parquet(f"{target}/{t}.parquet")
    return source, target


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_on_split_input(spark, split_copy, job):
    source, target = split_copy
    one = Counter(tuple(_key(v) for v in r) for r in job(spark, source).collect())
    many = Counter(tuple(_key(v) for v in r) for r in job(spark, target).collect())
    assert one == many
