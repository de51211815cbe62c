"""Cleaning, trip, station, fleet and quality jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from cyclekit.plans import bikes, cleaning, demand, docks, enrichment, fleet, popularity, quality, stations, trips
from tests.compare import assert_same

CASES = [
    (cleaning.london_stations_clean, cleaning.LONDON_STATIONS_CLEAN_SQL),
    (cleaning.washington_terminals_clean, cleaning.WASHINGTON_TERMINALS_CLEAN_SQL),
    (cleaning.calendar_days_clean, cleaning.CALENDAR_DAYS_CLEAN_SQL),
    (cleaning.london_holidays_clean, cleaning.LONDON_HOLIDAYS_CLEAN_SQL),
    (cleaning.washington_holidays_clean, cleaning.WASHINGTON_HOLIDAYS_CLEAN_SQL),
    (cleaning.london_journeys_clean, cleaning.LONDON_JOURNEYS_CLEAN_SQL),
    (cleaning.london_journeys_clean_with_time, cleaning.LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL),
    (trips.unified_trips, trips.UNIFIED_TRIPS_SQL),
    (trips.daily_trip_counts, trips.DAILY_TRIP_COUNTS_SQL),
    (trips.daily_trips_calendar, trips.DAILY_TRIPS_CALENDAR_SQL),
    (trips.holiday_vs_workday_demand, trips.HOLIDAY_VS_WORKDAY_DEMAND_SQL),
    (trips.hourly_demand_profile, trips.HOURLY_DEMAND_PROFILE_SQL),
    (trips.monthly_trips_trend, trips.MONTHLY_TRIPS_TREND_SQL),
    (trips.rolling_7day_trips, trips.ROLLING_7DAY_TRIPS_SQL),
    (trips.member_share_by_weekday, trips.MEMBER_SHARE_BY_WEEKDAY_SQL),
    (trips.duration_stats_by_member_type, trips.DURATION_STATS_BY_MEMBER_TYPE_SQL),
    (trips.duration_percentiles, trips.DURATION_PERCENTILES_SQL),
    (trips.round_trip_share, trips.ROUND_TRIP_SHARE_SQL),
    (trips.casual_share_by_hour, trips.CASUAL_SHARE_BY_HOUR_SQL),
    (stations.od_flow_counts, stations.OD_FLOW_COUNTS_SQL),
    (stations.top_routes_london, stations.TOP_ROUTES_LONDON_SQL),
    (stations.station_daily_flow, stations.STATION_DAILY_FLOW_SQL),
    (stations.station_name_variants, stations.STATION_NAME_VARIANTS_SQL),
    (stations.station_name_history, stations.STATION_NAME_HISTORY_SQL),
    (stations.monthly_station_rank, stations.MONTHLY_STATION_RANK_SQL),
    (stations.orphan_station_references, stations.ORPHAN_STATION_REFERENCES_SQL),
    (stations.trips_after_station_removal, stations.TRIPS_AFTER_STATION_REMOVAL_SQL),
    (stations.first_use_after_installation, stations.FIRST_USE_AFTER_INSTALLATION_SQL),
    (stations.station_utilisation, stations.STATION_UTILISATION_SQL),
    (stations.london_trip_speed, stations.LONDON_TRIP_SPEED_SQL),
    (stations.nearest_station, stations.NEAREST_STATION_SQL),
    (stations.peak_imbalance_stations, stations.PEAK_IMBALANCE_STATIONS_SQL),
    (stations.holiday_effect_by_station, stations.HOLIDAY_EFFECT_BY_STATION_SQL),
    (bikes.london_journeys_dedup, bikes.LONDON_JOURNEYS_DEDUP_SQL),
    (bikes.bike_usage_summary, bikes.BIKE_USAGE_SUMMARY_SQL),
    (bikes.bike_relocations, bikes.BIKE_RELOCATIONS_SQL),
    (bikes.bike_idle_gaps, bikes.BIKE_IDLE_GAPS_SQL),
    (bikes.duplicate_rental_report, bikes.DUPLICATE_RENTAL_REPORT_SQL),
    (enrichment.trips_enriched, enrichment.TRIPS_ENRICHED_SQL),
    (popularity.station_popularity_ranking, popularity.STATION_POPULARITY_RANKING_SQL),
    (popularity.casual_share_by_station, popularity.CASUAL_SHARE_BY_STATION_SQL),
    (fleet.bike_service_due, fleet.BIKE_SERVICE_DUE_SQL),
    (fleet.unreturned_bikes, fleet.UNRETURNED_BIKES_SQL),
    (fleet.peak_bikes_in_use, fleet.PEAK_BIKES_IN_USE_SQL),
    (demand.trips_cube, demand.TRIPS_CUBE_SQL),
    (demand.station_rushes, demand.STATION_RUSHES_SQL),
    (demand.station_demand_shifts, demand.STATION_DEMAND_SHIFTS_SQL),
    (demand.monthly_delivery_profile, demand.MONTHLY_DELIVERY_PROFILE_SQL),
    (docks.station_docks_in_use, docks.STATION_DOCKS_IN_USE_SQL),
    (quality.quarantine_bad_journeys, quality.QUARANTINE_BAD_JOURNEYS_SQL),
    (quality.trip_record_checks, quality.TRIP_RECORD_CHECKS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, root, which, query, sql):
    data = f"{root}/{which}"
    assert_same(query(spark, data), sql, data)
