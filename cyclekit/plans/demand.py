"""Demand over time: the dashboard cube, rushes at stations, lasting shifts, and monthly delivery checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.functions.dates import iso_day_of_week, seconds_between
from cyclekit.operators.profile import col
from cyclekit.operators.sequences import with_previous
from cyclekit.operators.timeseries import fill_days
from cyclekit.plans.cleaning import (
    LONDON_JOURNEYS_CLEAN_SQL,
    LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL,
    clean_london_journeys,
    rename_washington_trips,
)
from cyclekit.plans.trips import UNIFIED_TRIPS_SUBQUERY_SQL, load_unified_trips
from cyclekit.sources.schemas import LONDON_JOURNEY_COLUMNS, RAW_SCHEMAS, WASHINGTON_TRIP_COLUMNS
from cyclekit.sources.tables import read_table

RUSH_GAP_S = 300  # longest pause between two departures of one rush
SHIFT_DAYS = 28  # fewest days on either side of a shift
PROFILED_AT_ONCE = 3  # columns whose values one task counts together


def month_start(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def trips_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and ride time by city, month, weekday and member type, with every subtotal.

    ``totalled`` tells which dimensions a row sums up (8 city, 4 month, 2
    weekday, 1 member type).  Trips are summed to one row per combination
    first; only these rows are multiplied for the subtotals.
    """
    dimensions = ["city", "month", "day_of_week", "member_type"]
    finest = (load_unified_trips(spark, base_dir)
              .withColumns({"month": month_start("start_time"), "day_of_week": iso_day_of_week("start_time")})
              .groupBy(*dimensions)
              .agg(F.count(F.lit(1)).alias("trips"), F.count("duration_s").alias("timed"), F.sum("duration_s").alias("seconds")))
    totals = finest.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("totalled"), F.sum("trips").alias("n_trips"), F.sum("timed").alias("n_timed"),
        F.sum("seconds").alias("ride_time_s"))
    return totals.select("totalled", *dimensions, "n_trips", "n_timed", "ride_time_s")


def station_rushes(spark: SparkSession, base_dir: str, gap_s: int = RUSH_GAP_S) -> DataFrame:
    """Series of departures from a London station that follow each other within ``gap_s`` seconds.

    Departures are put together day by day and the parts of a rush that runs
    past midnight joined afterwards, so a busy station is shared by many tasks.
    """
    departures = (clean_london_journeys(read_table(spark, base_dir, "london_journeys"), keep_time=True)
                  .where(F.col("StartDate").isNotNull() & F.col("StartStationId").isNotNull())
                  .select("RentalId", F.col("StartStationId").alias("station_id"), "StartDate").distinct())
    paired = with_previous(departures, "station_id", ["StartDate", "RentalId"], F.to_date("StartDate"), ["StartDate"])
    pause = seconds_between("prev.StartDate", "StartDate")
    marked = paired.select("station_id", "StartDate", "RentalId", F.to_date("StartDate").alias("day"),
                           F.when(pause.isNull() | (pause > gap_s), F.col("StartDate")).alias("first"))
    so_far = Window.partitionBy("station_id", "day").orderBy("StartDate", "RentalId").rowsBetween(Window.unboundedPreceding, 0)
    parts = (marked.withColumn("rush_start", F.last("first", ignorenulls=True).over(so_far))
             .groupBy("station_id", "day", "rush_start").agg(F.max("StartDate").alias("rush_end"), F.count(F.lit(1)).alias("n")))
    # a day's departures before its first new rush go on with the last one of the days before
    earlier = Window.partitionBy("station_id").orderBy("day", F.asc_nulls_first("rush_start")).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("rush_start", F.last("rush_start", ignorenulls=True).over(earlier))
            .groupBy("station_id", "rush_start").agg(F.max("rush_end").alias("rush_end"), F.sum("n").alias("n_departures"))
            .where("n_departures > 1").select("station_id", "rush_start", "rush_end", "n_departures"))


def station_demand_shifts(spark: SparkSession, base_dir: str, least_days: int = SHIFT_DAYS) -> DataFrame:
    """The day on which each London station's daily departures changed level most clearly.

    The day splits the series, from the first departure to the last day of the
    data, into two parts whose means explain most of its variance.  Series hold
    one row per day, however many journeys there are.
    """
    journeys = clean_london_journeys(read_table(spark, base_dir, "london_journeys")).where(
        F.col("StartDate").isNotNull() & F.col("StartStationId").isNotNull())
    starts = journeys.select("RentalId", F.col("StartStationId").alias("station_id"), F.col("StartDate").alias("day")).distinct()
    daily = starts.groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("n"))
    last = journeys.agg(F.max("StartDate")).first()[0]
    to_the_end = daily.select("station_id").distinct().select("station_id", F.lit(last).cast("date").alias("day"), F.lit(0).alias("n"))
    series = fill_days(daily.unionByName(to_the_end).groupBy("station_id", "day").agg(F.sum("n").alias("n")), ["station_id"], "day", ["n"])
    station = Window.partitionBy("station_id")
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days, total, squares = F.count(F.lit(1)).over(station), F.sum("n").over(station), F.sum(F.col("n") * F.col("n")).over(station)
    sums = series.select("station_id", "day", days.alias("days"), total.alias("total"), squares.alias("squares"),
                         F.count(F.lit(1)).over(before).alias("days_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("total_before"))
    days_after = F.col("days") - F.col("days_before")
    spread = (F.col("squares") * F.col("days") - F.col("total") * F.col("total")).cast("double")
    split = sums.where((F.col("days_before") >= least_days) & (days_after >= least_days) & (spread > 0))
    difference = (F.col("total_before") * F.col("days") - F.col("total") * F.col("days_before")).cast("double")
    split = split.select("station_id", "day", (F.col("total_before") / F.col("days_before")).alias("mean_before"),
                         ((F.col("total") - F.col("total_before")) / days_after).alias("mean_after"),
                         (difference * difference / (spread * F.col("days_before") * days_after)).alias("explained"))
    best = split.withColumn("most", F.max("explained").over(station)).where("explained >= most * (1 - 1e-9)")
    return (best.groupBy("station_id").agg(F.min(F.struct("day", "mean_before", "mean_after", "explained")).alias("best"))
            .select("station_id", F.col("best.day").alias("shift_date"), "best.mean_before", "best.mean_after", "best.explained"))


def monthly_profile(df: DataFrame, name: str, time: str, at_once: int = PROFILED_AT_ONCE) -> DataFrame:
    """Rows, nulls, distinct and new values of every column, by month of ``time``.

    A value is new in the first month that has it; rows without a time come last.
    Repeated values are counted before the shuffle, so a hot one costs a row per task.
    A task counts the values of ``at_once`` columns only, which bounds what it
    holds however wide the table is.
    """
    parts = [df.columns[i:i + at_once] for i in range(0, len(df.columns), at_once)]
    return reduce(DataFrame.unionByName, [_monthly_counts(df, columns, time) for columns in parts]).select(
        F.lit(name).alias("table_name"), "month", "column_name", "n_rows", "n_null", "n_distinct", "n_new")


def _monthly_counts(df: DataFrame, columns: Sequence[str], time: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(month_start(time).alias("month"), F.inline(cells)).groupBy("column_name", "value", "month")
              .agg(F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("column_name", "value").orderBy(F.asc_nulls_last("month"))
    known = F.col("value").isNotNull()
    return (counts.withColumn("place", F.row_number().over(in_order)).groupBy("month", "column_name")
            .agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_null"),
                 F.count("value").alias("n_distinct"), F.count_if(known & (F.col("place") == 1)).alias("n_new")))


def monthly_delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of both trip exports month by month, to notice missing values, new labels and lost rows."""
    tables = {"london_journeys": clean_london_journeys(read_table(spark, base_dir, "london_journeys"), keep_time=True),
              "washington_trips": rename_washington_trips(read_table(spark, base_dir, "washington_trips"))}
    return reduce(DataFrame.unionByName, [monthly_profile(df, name, "StartDate") for name, df in tables.items()])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
TRIPS_CUBE_SQL = f"""
SELECT CAST(grouping(city, month, day_of_week, member_type) AS INTEGER) AS totalled, city, month, day_of_week, member_type,
       count(*) AS n_trips, count(duration_s) AS n_timed, CAST(sum(duration_s) AS BIGINT) AS ride_time_s
FROM (SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS month, CAST(isodow(start_time) AS INTEGER) AS day_of_week
      FROM {UNIFIED_TRIPS_SUBQUERY_SQL})
GROUP BY CUBE (city, month, day_of_week, member_type)"""

STATION_RUSHES_SQL = f"""
WITH departures AS (
  SELECT DISTINCT RentalId, StartStationId AS station_id, StartDate AS t FROM ({LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL})
  WHERE StartDate IS NOT NULL),
marked AS (
  SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER (PARTITION BY station_id ORDER BY t, RentalId)) > {RUSH_GAP_S}, true) AS is_new
  FROM departures),
numbered AS (SELECT *, count(*) FILTER (WHERE is_new) OVER (PARTITION BY station_id ORDER BY t, RentalId) AS rush FROM marked)
SELECT station_id, min(t) AS rush_start, max(t) AS rush_end, count(*) AS n_departures
FROM numbered GROUP BY station_id, rush HAVING count(*) > 1"""

STATION_DEMAND_SHIFTS_SQL = f"""
WITH starts AS (
  SELECT DISTINCT RentalId, StartStationId AS station_id, StartDate AS day FROM ({LONDON_JOURNEYS_CLEAN_SQL}) WHERE StartDate IS NOT NULL),
days AS (
  SELECT station_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM starts), INTERVAL 1 DAY)) AS DATE) AS day
  FROM starts GROUP BY station_id),
series AS (SELECT d.station_id, d.day, count(s.RentalId) AS n FROM days d LEFT JOIN starts s USING (station_id, day) GROUP BY ALL),
parts AS (
  SELECT a.station_id, a.day, avg(b.n) AS mean_all, avg(b.n) FILTER (WHERE b.day < a.day) AS mean_before,
         avg(b.n) FILTER (WHERE b.day >= a.day) AS mean_after, count(*) FILTER (WHERE b.day < a.day) AS n_before,
         count(*) FILTER (WHERE b.day >= a.day) AS n_after, var_pop(b.n) * count(*) AS spread
  FROM series a JOIN series b USING (station_id) GROUP BY ALL),
gains AS (
  SELECT *, (n_before * (mean_before - mean_all) ^ 2 + n_after * (mean_after - mean_all) ^ 2) / spread AS explained
  FROM parts WHERE n_before >= {SHIFT_DAYS} AND n_after >= {SHIFT_DAYS} AND spread > 0)
SELECT station_id, day AS shift_date, mean_before, mean_after, explained
FROM (SELECT *, max(explained) OVER (PARTITION BY station_id) AS most FROM gains) WHERE explained >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY day) = 1"""


def _monthly_profile_sql(name: str, source: str, time: str, columns: dict[str, str]) -> str:
    cells = " UNION ALL ".join(
        f"SELECT '{new}' AS column_name, CAST(date_trunc('month', {time}) AS DATE) AS month, CAST({old} AS VARCHAR) AS value FROM {source}"
        for old, new in columns.items())
    return f"""
SELECT '{name}' AS table_name, month, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       count(DISTINCT value) FILTER (WHERE coalesce(month, DATE '9999-01-01') = first) AS n_new
FROM (SELECT *, min(coalesce(month, DATE '9999-01-01')) OVER (PARTITION BY column_name, value) AS first FROM ({cells}))
GROUP BY month, column_name"""


MONTHLY_DELIVERY_PROFILE_SQL = _monthly_profile_sql(
    "london_journeys", f"({LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL})", "StartDate",
    {c: c for c in LONDON_JOURNEY_COLUMNS}) + " UNION ALL " + _monthly_profile_sql(
    "washington_trips", "washington_trips", "start_date",
    dict(zip(RAW_SCHEMAS["washington_trips"].fieldNames(), WASHINGTON_TRIP_COLUMNS, strict=True)))
