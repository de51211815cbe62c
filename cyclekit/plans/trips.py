"""Trip analytics over both cities: one unified trip table and the demand reports built on it.

London journeys and Washington trips are brought to one schema
(``unified_trips``), so every demand report is written once for both
cities.  All reports are grouped aggregations with a map-side combine; the
only windows run over per-day or per-month aggregates, whose size is the
number of days, not the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.functions.dates import (
    duckdb_day_first_date,
    duckdb_day_first_timestamp,
    iso_day_of_week,
)
from cyclekit.operators.percentiles import nearest_rank_percentiles
from cyclekit.operators.sketches import heavy_hitters
from cyclekit.operators.timeseries import fill_days
from cyclekit.plans.cleaning import (
    CALENDAR_DAYS_CLEAN_SQL,
    MERGED_FESTIVITY_SQL,
    clean_calendar_days,
    clean_london_holidays,
    clean_london_journeys,
    clean_washington_holidays,
)
from cyclekit.sources.schemas import UNIFIED_TRIP_SCHEMA
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table

CITIES = ("london", "washington")


# ------------------------------------------------------------------ unified table
def unify_trips(london_clean_with_time: DataFrame, washington_raw: DataFrame) -> DataFrame:
    """Both cities' trips under one schema, every input row kept.

    London rows come from the cleaned journeys with parsed times; Washington
    rows keep their raw values.  Bikes become text (London ids as decimal
    text), and only Washington has a member type.
    """
    london = london_clean_with_time.select(
        F.lit("london").alias("city"),
        F.col("RentalId").cast("bigint").alias("rental_id"),
        F.col("StartDate").alias("start_time"),
        F.col("EndDate").alias("end_time"),
        F.col("Duration").alias("duration_s"),
        F.col("StartStationId").alias("start_station_id"),
        F.col("StartStationName").alias("start_station_name"),
        F.col("EndStationId").alias("end_station_id"),
        F.col("EndStationName").alias("end_station_name"),
        F.col("BikeId").cast("string").alias("bike"),
        F.lit(None).cast("string").alias("member_type"),
    )
    washington = washington_raw.select(
        F.lit("washington").alias("city"),
        F.lit(None).cast("bigint").alias("rental_id"),
        F.col("start_date").alias("start_time"),
        F.col("end_date").alias("end_time"),
        F.col("duration").alias("duration_s"),
        F.col("start_station_number").alias("start_station_id"),
        F.col("start_station").alias("start_station_name"),
        F.col("end_station_number").alias("end_station_id"),
        F.col("end_station").alias("end_station_name"),
        F.col("bike_number").alias("bike"),
        F.col("member_type").alias("member_type"),
    )
    unified = london.unionByName(washington)
    return unified.select(*[F.col(f.name).cast(f.dataType) for f in UNIFIED_TRIP_SCHEMA.fields])


def load_unified_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unified trips, derived lazily from the raw tables in ``base_dir``."""
    london = clean_london_journeys(read_table(spark, base_dir, "london_journeys"), keep_time=True)
    return unify_trips(london, read_table(spark, base_dir, "washington_trips"))


def unified_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unified trip table and return it."""
    return write_new_table(spark, load_unified_trips(spark, base_dir), "unified_trips")


# --------------------------------------------------------------- daily demand
def daily_counts(trips: DataFrame) -> DataFrame:
    """Trips started per city and day (city, trip_date, n_trips)."""
    return (trips.where(F.col("start_time").isNotNull())
            .groupBy("city", F.to_date("start_time").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def daily_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips started per city and calendar day."""
    return daily_counts(load_unified_trips(spark, base_dir))


def city_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed holiday dates of both cities (city, holiday_date, Festivity), labels merged."""
    london = clean_london_holidays(read_table(spark, base_dir, "london_holidays"))
    washington = clean_washington_holidays(read_table(spark, base_dir, "washington_holidays"))
    both = (london.select(F.lit("london").alias("city"), "Date", "Festivity")
            .unionByName(washington.select(F.lit("washington").alias("city"), "Date", "Festivity")))
    return both.where(F.col("Date").isNotNull()).withColumnRenamed("Date", "holiday_date")


def daily_trips_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips per city with the calendar weekday and the city's holiday, if any.

    The calendar and holiday lookups are reduced to one row per date before
    the join, so repeated calendar rows cannot multiply trip counts.
    """
    daily = daily_counts(load_unified_trips(spark, base_dir))
    calendar = (clean_calendar_days(read_table(spark, base_dir, "calendar_days"))
                .groupBy(F.col("Date").alias("trip_date"))
                .agg(F.min("DayOfWeek").alias("day_of_week")))
    holidays = (city_holidays(spark, base_dir)
                .groupBy("city", F.col("holiday_date").alias("trip_date"))
                .agg(F.min("Festivity").alias("holiday_name"), F.lit(True).alias("is_holiday")))
    out = daily.join(calendar, "trip_date", "left").join(holidays, ["city", "trip_date"], "left")
    return out.select("city", "trip_date", "n_trips", "day_of_week",
                      F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"), "holiday_name")


def holiday_vs_workday_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average trips per day on holidays, weekends and working days, per city.

    Every day of a city's trip range counts, days without trips as 0.
    """
    days = fill_days(daily_counts(load_unified_trips(spark, base_dir)),
                     ["city"], "trip_date", ["n_trips"])
    holiday_days = (city_holidays(spark, base_dir)
                    .select("city", F.col("holiday_date").alias("trip_date"))
                    .distinct().withColumn("__holiday", F.lit(True)))
    days = days.join(holiday_days, ["city", "trip_date"], "left")
    kind = (F.when(F.col("__holiday"), "holiday")
            .when(F.dayofweek("trip_date").isin(1, 7), "weekend")
            .otherwise("workday"))
    return (days.groupBy("city", kind.alias("day_kind"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n_trips").cast("bigint").alias("n_trips"))
            .withColumn("avg_trips_per_day", F.col("n_trips") / F.col("n_days")))


def hourly_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per city, ISO weekday (1 = Monday) and hour of the local start time."""
    trips = load_unified_trips(spark, base_dir).where(F.col("start_time").isNotNull())
    return (trips.groupBy("city",
                          iso_day_of_week("start_time").alias("day_of_week"),
                          F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def monthly_trips_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per city and month, with the previous calendar month and the change in percent."""
    monthly = (daily_counts(load_unified_trips(spark, base_dir))
               .groupBy("city", F.trunc("trip_date", "month").alias("month"))
               .agg(F.sum("n_trips").cast("bigint").alias("n_trips")))
    w = Window.partitionBy("city").orderBy("month")
    prev_month, prev_n = F.lag("month").over(w), F.lag("n_trips").over(w)
    monthly = monthly.withColumns({"__pm": prev_month, "__pn": prev_n})
    adjacent = F.col("__pm") == F.add_months("month", -1)
    prev = F.when(adjacent, F.col("__pn"))
    return monthly.select(
        "city", "month", "n_trips", prev.alias("prev_n_trips"),
        (F.lit(100.0) * (F.col("n_trips") - prev) / prev).alias("pct_change"),
    )


def rolling_7day_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips and their mean over the day and the six days before, per city."""
    days = fill_days(daily_counts(load_unified_trips(spark, base_dir)),
                     ["city"], "trip_date", ["n_trips"])
    w = Window.partitionBy("city").orderBy("trip_date").rowsBetween(-6, 0)
    return days.select("city", "trip_date", F.col("n_trips").cast("bigint").alias("n_trips"),
                       F.avg("n_trips").over(w).alias("avg_7d"))


# ----------------------------------------------------------------- riders
def member_share_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each Washington member type among the trips of each ISO weekday."""
    trips = read_table(spark, base_dir, "washington_trips")
    counts = (trips.groupBy(iso_day_of_week("start_date").alias("day_of_week"), "member_type")
              .agg(F.count(F.lit(1)).alias("n")))
    day_total = F.sum("n").over(Window.partitionBy("day_of_week"))
    return counts.withColumn("share", F.col("n") / day_total)


def duration_stats_by_member_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration count, mean, sample deviation, range and lower median per member type."""
    trips = read_table(spark, base_dir, "washington_trips")
    stats = trips.groupBy("member_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration").alias("mean_s"),
        F.stddev_samp("duration").alias("stddev_s"),
        F.min("duration").alias("min_s"),
        F.max("duration").alias("max_s"),
    )
    median = nearest_rank_percentiles(trips, ["member_type"], "duration", {"median_s": 50},
                                      count_name=None)
    return stats.join(median, stats["member_type"].eqNullSafe(median["member_type"]), "left").select(
        stats["member_type"], "n", "mean_s", "stddev_s", "min_s", "max_s", "median_s")


def duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank duration percentiles (p50, p90, p99) per city."""
    trips = load_unified_trips(spark, base_dir)
    return nearest_rank_percentiles(trips, ["city"], "duration_s",
                                    {"p50": 50, "p90": 90, "p99": 99})


def round_trip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and start station: trips, trips back to the same station, and their share."""
    trips = load_unified_trips(spark, base_dir).where(F.col("start_station_id").isNotNull())
    return (trips.groupBy("city", "start_station_id")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1))
                 .alias("n_round"))
            .withColumn("share", F.col("n_round") / F.col("n_trips")))


# ------------------------------------------------------------ approximate and samples
def approx_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quantiles per city (rank error about 1/accuracy of n)."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    trips = load_unified_trips(spark, base_dir)
    per_city = trips.groupBy("city").agg(
        F.percentile_approx("duration_s", qs, accuracy).alias("__v"),
        F.count("duration_s").alias("n"),
    )
    return per_city.select(
        "city", F.posexplode("__v").alias("__i", "value"), "n",
    ).select("city", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("__i") + 1).alias("q"),
             F.col("value").cast("int").alias("value"), "n")


def approx_top_start_stations(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Start stations holding at least ``support`` of a city's trips, from one bounded-memory pass."""
    trips = load_unified_trips(spark, base_dir).select("city", "start_station_id")
    hitters = heavy_hitters(trips, "city", "start_station_id", support)
    return hitters.select("city", F.col("start_station_id").cast("int").alias("station_id"), "est_n")


def sample_trips_by_city(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """A stratified Bernoulli sample: each trip kept with probability ``fraction`` per city."""
    trips = load_unified_trips(spark, base_dir)
    return trips.sampleBy("city", {c: fraction for c in CITIES}, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
_CLEAN_CALENDAR_SQL = f"({CALENDAR_DAYS_CLEAN_SQL})"

UNIFIED_TRIPS_SUBQUERY_SQL = f"""(
SELECT 'london' AS city, rental_id, {duckdb_day_first_timestamp('start_date')} AS start_time,
       {duckdb_day_first_timestamp('end_date')} AS end_time, duration AS duration_s,
       start_station_id, start_station_name, end_station_id, end_station_name,
       CAST(bike_id AS VARCHAR) AS bike, NULL::VARCHAR AS member_type
FROM london_journeys
UNION ALL
SELECT 'washington', NULL::BIGINT, start_date, end_date, duration, start_station_number, start_station,
       end_station_number, end_station, bike_number, member_type
FROM washington_trips)"""

_DAILY_SQL = f"""(
SELECT city, CAST(start_time AS DATE) AS trip_date, count(*) AS n_trips
FROM {UNIFIED_TRIPS_SUBQUERY_SQL} WHERE start_time IS NOT NULL GROUP BY 1, 2)"""

HOLIDAYS_SQL = f"""(
SELECT 'london' AS city, {duckdb_day_first_date('Date')} AS holiday_date, Festivity FROM london_holidays
UNION ALL
SELECT 'washington', {duckdb_day_first_date('Date')}, {MERGED_FESTIVITY_SQL} FROM washington_holidays)"""

_DAY_SPINE_SQL = f"""(
SELECT b.city, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS trip_date
FROM (SELECT city, min(trip_date) AS lo, max(trip_date) AS hi FROM {_DAILY_SQL} GROUP BY 1) b)"""

_FILLED_DAYS_SQL = f"""(
SELECT s.city, s.trip_date, coalesce(d.n_trips, 0) AS n_trips
FROM {_DAY_SPINE_SQL} s LEFT JOIN {_DAILY_SQL} d ON d.city = s.city AND d.trip_date = s.trip_date)"""

UNIFIED_TRIPS_SQL = f"SELECT * FROM {UNIFIED_TRIPS_SUBQUERY_SQL}"

DAILY_TRIP_COUNTS_SQL = f"SELECT * FROM {_DAILY_SQL}"

DAILY_TRIPS_CALENDAR_SQL = f"""
WITH cal AS (SELECT Date AS trip_date, min(DayOfWeek) AS day_of_week FROM {_CLEAN_CALENDAR_SQL} GROUP BY 1),
     hol AS (SELECT city, holiday_date, min(Festivity) AS holiday_name FROM {HOLIDAYS_SQL}
             WHERE holiday_date IS NOT NULL GROUP BY 1, 2)
SELECT d.city, d.trip_date, d.n_trips, cal.day_of_week, hol.holiday_date IS NOT NULL AS is_holiday,
       hol.holiday_name
FROM {_DAILY_SQL} d
LEFT JOIN cal ON cal.trip_date = d.trip_date
LEFT JOIN hol ON hol.city = d.city AND hol.holiday_date = d.trip_date"""

HOLIDAY_VS_WORKDAY_DEMAND_SQL = f"""
WITH hd AS (SELECT DISTINCT city, holiday_date FROM {HOLIDAYS_SQL} WHERE holiday_date IS NOT NULL),
     x AS (SELECT f.city, f.n_trips,
                  CASE WHEN hd.holiday_date IS NOT NULL THEN 'holiday'
                       WHEN isodow(f.trip_date) IN (6, 7) THEN 'weekend' ELSE 'workday' END AS day_kind
           FROM {_FILLED_DAYS_SQL} f
           LEFT JOIN hd ON hd.city = f.city AND hd.holiday_date = f.trip_date)
SELECT city, day_kind, count(*) AS n_days, CAST(sum(n_trips) AS BIGINT) AS n_trips,
       sum(n_trips) / count(*) AS avg_trips_per_day
FROM x GROUP BY 1, 2"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT city, CAST(isodow(start_time) AS INTEGER) AS day_of_week, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS n_trips
FROM {UNIFIED_TRIPS_SUBQUERY_SQL} WHERE start_time IS NOT NULL GROUP BY 1, 2, 3"""

MONTHLY_TRIPS_TREND_SQL = f"""
WITH m AS (SELECT city, CAST(date_trunc('month', trip_date) AS DATE) AS month,
                  CAST(sum(n_trips) AS BIGINT) AS n_trips
           FROM {_DAILY_SQL} GROUP BY 1, 2)
SELECT m.city, m.month, m.n_trips, p.n_trips AS prev_n_trips,
       100.0 * (m.n_trips - p.n_trips) / p.n_trips AS pct_change
FROM m LEFT JOIN m p ON p.city = m.city AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

ROLLING_7DAY_TRIPS_SQL = f"""
SELECT city, trip_date, CAST(n_trips AS BIGINT) AS n_trips,
       avg(n_trips) OVER (PARTITION BY city ORDER BY trip_date
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM {_FILLED_DAYS_SQL}"""

MEMBER_SHARE_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(start_date) AS INTEGER) AS day_of_week, member_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY isodow(start_date)) AS share
FROM washington_trips GROUP BY isodow(start_date), member_type"""

DURATION_STATS_BY_MEMBER_TYPE_SQL = """
WITH v AS (SELECT member_type, duration,
                  row_number() OVER (PARTITION BY member_type ORDER BY duration) AS rn,
                  count(*) OVER (PARTITION BY member_type) AS cnt
           FROM washington_trips WHERE duration IS NOT NULL),
     med AS (SELECT member_type, min(duration) FILTER (WHERE rn = (cnt + 1) // 2) AS median_s
             FROM v GROUP BY 1),
     s AS (SELECT member_type, count(*) AS n, avg(duration) AS mean_s, stddev_samp(duration) AS stddev_s,
                  min(duration) AS min_s, max(duration) AS max_s
           FROM washington_trips GROUP BY 1)
SELECT s.member_type, n, mean_s, stddev_s, min_s, max_s, med.median_s
FROM s LEFT JOIN med ON med.member_type IS NOT DISTINCT FROM s.member_type"""

DURATION_PERCENTILES_SQL = f"""
WITH v AS (SELECT city, duration_s, row_number() OVER (PARTITION BY city ORDER BY duration_s) AS rn,
                  count(*) OVER (PARTITION BY city) AS cnt
           FROM {UNIFIED_TRIPS_SUBQUERY_SQL} WHERE duration_s IS NOT NULL)
SELECT city, max(cnt) AS n,
       min(duration_s) FILTER (WHERE rn = (50 * cnt + 99) // 100) AS p50,
       min(duration_s) FILTER (WHERE rn = (90 * cnt + 99) // 100) AS p90,
       min(duration_s) FILTER (WHERE rn = (99 * cnt + 99) // 100) AS p99
FROM v GROUP BY city"""

ROUND_TRIP_SHARE_SQL = f"""
SELECT city, start_station_id, count(*) AS n_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS n_round,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM {UNIFIED_TRIPS_SUBQUERY_SQL} WHERE start_station_id IS NOT NULL GROUP BY 1, 2"""


def casual_share_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and casual riders per weekday type and start hour in Washington.

    Over trips whose member type is 'Member' or 'Casual': day_type 'weekday'
    (Monday to Friday) or 'weekend', hour 0..23 of the start time, the two
    counts and the casual share; shows when occasional riders use the
    system, for pricing and marketing.
    """
    t = read_table(spark, base_dir, "washington_trips").where(F.col("member_type").isin("Member", "Casual"))
    day_type = F.when(iso_day_of_week("start_date") <= 5, "weekday").otherwise("weekend")
    counts = t.groupBy(day_type.alias("day_type"), F.hour("start_date").alias("hour")).agg(
        F.count(F.when(F.col("member_type") == "Member", 1)).alias("n_member"),
        F.count(F.when(F.col("member_type") == "Casual", 1)).alias("n_casual"))
    return counts.withColumn("casual_share", F.col("n_casual") / (F.col("n_member") + F.col("n_casual")))


CASUAL_SHARE_BY_HOUR_SQL = """
SELECT CASE WHEN isodow(start_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
       CAST(hour(start_date) AS INTEGER) AS hour,
       count(*) FILTER (WHERE member_type = 'Member') AS n_member,
       count(*) FILTER (WHERE member_type = 'Casual') AS n_casual,
       count(*) FILTER (WHERE member_type = 'Casual') / count(*) AS casual_share
FROM washington_trips WHERE member_type IN ('Member', 'Casual') GROUP BY 1, 2"""
