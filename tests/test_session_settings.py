"""Jobs give the same rows whatever the session time zone and ANSI setting."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from cyclekit.plans import bikes, cleaning, trips

JOBS = [trips.hourly_demand_profile, trips.daily_trip_counts, bikes.bike_relocations,
        cleaning.london_journeys_clean_with_time]
SETTINGS = [("spark.sql.session.timeZone", "Europe/London"),
            ("spark.sql.session.timeZone", "America/New_York"),
            ("spark.sql.ansi.enabled", "false")]


def _rows(df):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect())


@pytest.mark.parametrize("key,value", SETTINGS)
@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_other_settings(spark, odd, job, key, value):
    expected = _rows(job(spark, odd))
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        assert _rows(job(spark, odd)) == expected
    finally:
        spark.conf.set(key, before)
