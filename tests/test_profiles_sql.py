"""Profile reports against DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cyclekit.plans import profiles
from tests.compare import assert_same

CASES = [
    (profiles.row_counts, profiles.ROW_COUNTS_SQL),
    (profiles.null_counts_london_journeys, profiles.NULL_COUNTS_LONDON_JOURNEYS_SQL),
    (profiles.null_counts_washington_trips, profiles.NULL_COUNTS_WASHINGTON_TRIPS_SQL),
    (profiles.null_or_nan_counts_terminals, profiles.NULL_OR_NAN_COUNTS_TERMINALS_SQL),
    (profiles.missing_counts_calendar_stages, profiles.MISSING_COUNTS_CALENDAR_STAGES_SQL),
    (profiles.describe_london_stations, profiles.DESCRIBE_LONDON_STATIONS_SQL),
    (profiles.describe_washington_trips, profiles.DESCRIBE_WASHINGTON_TRIPS_SQL),
    (profiles.describe_london_journeys, profiles.DESCRIBE_LONDON_JOURNEYS_SQL),
    (profiles.date_coverage_london_stations, profiles.DATE_COVERAGE_LONDON_STATIONS_SQL),
    (profiles.date_coverage_holidays, profiles.DATE_COVERAGE_HOLIDAYS_SQL),
    (profiles.text_range_calendar_dates, profiles.TEXT_RANGE_CALENDAR_DATES_SQL),
    (profiles.time_span_washington_trips, profiles.TIME_SPAN_WASHINGTON_TRIPS_SQL),
    (profiles.time_span_london_journeys, profiles.TIME_SPAN_LONDON_JOURNEYS_SQL),
    (profiles.distinct_counts_london_journeys, profiles.DISTINCT_COUNTS_LONDON_JOURNEYS_SQL),
    (profiles.distinct_counts_washington_trips, profiles.DISTINCT_COUNTS_WASHINGTON_TRIPS_SQL),
    (profiles.key_profile_terminals, profiles.KEY_PROFILE_TERMINALS_SQL),
    (profiles.member_type_counts, profiles.MEMBER_TYPE_COUNTS_SQL),
    (profiles.station_status_counts, profiles.STATION_STATUS_COUNTS_SQL),
    (profiles.day_of_week_counts, profiles.DAY_OF_WEEK_COUNTS_SQL),
    (profiles.festivity_counts_london, profiles.FESTIVITY_COUNTS_LONDON_SQL),
    (profiles.festivity_counts_washington, profiles.FESTIVITY_COUNTS_WASHINGTON_SQL),
    (profiles.holiday_label_mapping, profiles.HOLIDAY_LABEL_MAPPING_SQL),
    (profiles.top_start_stations_london, profiles.TOP_START_STATIONS_LONDON_SQL),
    (profiles.top_end_stations_london, profiles.TOP_END_STATIONS_LONDON_SQL),
    (profiles.top_start_stations_washington, profiles.TOP_START_STATIONS_WASHINGTON_SQL),
    (profiles.top_end_stations_washington, profiles.TOP_END_STATIONS_WASHINGTON_SQL),
    (profiles.schema_report_stations, profiles.SCHEMA_REPORT_STATIONS_SQL),
    (profiles.schema_report_journeys, profiles.SCHEMA_REPORT_JOURNEYS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, which, query, sql):
    data = f"{root}/{which}"
    assert_same(query(spark, data), sql, data)
