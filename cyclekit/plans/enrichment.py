"""One wide trip table: both cities' trips with calendar, holidays and station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.operators.joins import broadcast_if_small
from cyclekit.plans.cleaning import CALENDAR_DAYS_CLEAN_SQL, clean_calendar_days, clean_london_stations
from cyclekit.plans.stations import LATEST_STATIONS_SQL, latest_station_rows
from cyclekit.plans.trips import HOLIDAYS_SQL, UNIFIED_TRIPS_SUBQUERY_SQL, city_holidays, load_unified_trips
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table


def station_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city, station_id, latitude, longitude) of every station with one known position.

    London stations count with their last-installed row.  A Washington number
    that several terminals share is ambiguous and left out.
    """
    london = latest_station_rows(clean_london_stations(read_table(spark, base_dir, "london_stations")))
    washington = (read_table(spark, base_dir, "washington_terminals")
                  .groupBy(F.col("terminal_number").alias("station_id"))
                  .agg(F.count(F.lit(1)).alias("n"), F.first("latitude").alias("latitude"),
                       F.first("longitude").alias("longitude")).where("n = 1"))
    columns = ["station_id", "latitude", "longitude"]
    both = (london.select(F.lit("london").alias("city"), *columns)
            .unionByName(washington.select(F.lit("washington").alias("city"), *columns)))
    return both.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")


def trips_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the wide trip table and return it; every trip stays one row.

    All lookups hold one row per key and are small, so the trips themselves
    are scanned, joined by broadcast and written without a shuffle.
    """
    trips = load_unified_trips(spark, base_dir)
    calendar = (clean_calendar_days(read_table(spark, base_dir, "calendar_days"))
                .groupBy(F.col("Date").alias("trip_date"))
                .agg(F.min("DayOfWeek").alias("day_of_week"), F.min("Season").alias("season")))
    holidays = (city_holidays(spark, base_dir).groupBy("city", F.col("holiday_date").alias("trip_date"))
                .agg(F.lit(True).alias("listed"), F.min("Festivity").alias("holiday_name")))
    positions = broadcast_if_small(station_positions(spark, base_dir))
    wide = (trips.withColumn("trip_date", F.to_date("start_time"))
            .join(broadcast_if_small(calendar), "trip_date", "left")
            .join(broadcast_if_small(holidays), ["city", "trip_date"], "left"))
    for side in ("start", "end"):
        wide = wide.join(positions.toDF("city", f"{side}_station_id", f"{side}_latitude", f"{side}_longitude"),
                         ["city", f"{side}_station_id"], "left")
    is_holiday = F.when(F.col("start_time").isNotNull(), F.coalesce("listed", F.lit(False)))
    return write_new_table(spark, wide.select(
        *trips.columns, "trip_date", "day_of_week", "season", is_holiday.alias("is_holiday"), "holiday_name",
        "start_latitude", "start_longitude", "end_latitude", "end_longitude"), "trips_enriched")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
TRIPS_ENRICHED_SQL = f"""
WITH positions AS (
  SELECT * FROM (
    SELECT 'london' AS city, station_id, latitude, longitude FROM {LATEST_STATIONS_SQL}
    UNION ALL
    SELECT 'washington', terminal_number, min(latitude), min(longitude) FROM washington_terminals
    GROUP BY 2 HAVING count(*) = 1)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
calendar AS (SELECT Date AS day, min(DayOfWeek) AS day_of_week, min(Season) AS season
             FROM ({CALENDAR_DAYS_CLEAN_SQL}) GROUP BY 1),
holidays AS (SELECT city, holiday_date, min(Festivity) AS holiday_name FROM {HOLIDAYS_SQL} GROUP BY 1, 2)
SELECT t.*, CAST(t.start_time AS DATE) AS trip_date, c.day_of_week, c.season,
       CASE WHEN t.start_time IS NOT NULL THEN h.holiday_date IS NOT NULL END AS is_holiday, h.holiday_name,
       s.latitude AS start_latitude, s.longitude AS start_longitude,
       e.latitude AS end_latitude, e.longitude AS end_longitude
FROM {UNIFIED_TRIPS_SUBQUERY_SQL} t
LEFT JOIN calendar c ON c.day = CAST(t.start_time AS DATE)
LEFT JOIN holidays h ON h.city = t.city AND h.holiday_date = CAST(t.start_time AS DATE)
LEFT JOIN positions s ON s.city = t.city AND s.station_id = t.start_station_id
LEFT JOIN positions e ON e.city = t.city AND e.station_id = t.end_station_id"""
