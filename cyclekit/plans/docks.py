"""How full stations are, and how many bikes pass through an area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.functions.dates import seconds_between
from cyclekit.operators.joins import broadcast_if_small
from cyclekit.operators.sequences import with_previous
from cyclekit.plans.bikes import HIRE_PAIRS_SQL, consecutive_hires
from cyclekit.plans.cleaning import clean_london_journeys, clean_london_stations
from cyclekit.plans.demand import month_start
from cyclekit.plans.stations import LATEST_STATIONS_SQL, latest_station_rows
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table

HOUR, DAY = 3600, 86400
SKETCH_BITS = 14  # log2 of a sketch's registers: estimates deviate by about 0.8 %


def _epoch(time: str) -> Column:
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def docked_levels(stays: DataFrame) -> DataFrame:
    """From stays (station_id, first, end), in seconds, to spans of time with an unchanged number of them.

    Returns (station_id, first, end, docked).  Arrivals and departures are summed
    day by day, each day starting from the balance of those before, so that a
    busy station is shared by many tasks.
    """
    moves = stays.select("station_id", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("move")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("move")))))
    moves = moves.groupBy("station_id", "at").agg(F.sum("move").alias("move")).withColumn("day", F.floor(F.col("at") / DAY))
    own = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    balance = (moves.groupBy("station_id", "day").agg(F.sum("move").alias("sum"))
               .select("station_id", "day", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried")))
    levels = moves.join(balance, ["station_id", "day"]).select(
        "station_id", "day", "at", (F.col("carried") + F.sum("move").over(own)).alias("docked"))
    return (with_previous(levels, "station_id", ["at"], F.col("day"), ["at", "docked"]).where("prev.docked > 0")
            .select("station_id", F.col("prev.at").alias("first"), F.col("at").alias("end"), "prev.docked"))


def station_docks_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes docked at each London station by hour of the day, on average and at most, beside its docking points.

    A bike is docked between two consecutive hires if the second starts where
    the first ended.  Other stays are unknown, so these are lower bounds.
    """
    hires = consecutive_hires(spark, base_dir)
    days = hires.agg(F.min(F.floor(_epoch("StartDate") / DAY)).alias("first"), F.max(F.floor(_epoch("StartDate") / DAY)).alias("last")).first()
    if days["first"] is None:
        days = {"first": 0, "last": 0}
    stays = hires.where((F.col("prev.EndStationId") == F.col("StartStationId")) & (F.col("prev.EndDate") < F.col("StartDate"))).select(
        F.col("StartStationId").alias("station_id"),
        F.greatest(_epoch("prev.EndDate"), F.lit(days["first"] * DAY)).alias("first"), _epoch("StartDate").alias("end")).where("first < end")
    # a span touches each hour of the day once, or all of them if it lasts a day
    first, end = F.col("first"), F.col("end")
    hours = F.least(F.floor((end - 1) / HOUR) - F.floor(first / HOUR), F.lit(23))
    touched = docked_levels(stays).select("*", F.explode(F.sequence(F.floor(first / HOUR), F.floor(first / HOUR) + hours)).alias("at"))
    hour = F.pmod("at", F.lit(24))
    # seconds of this hour of the day from the epoch up to a moment
    up_to = lambda t: F.floor(t / DAY) * HOUR + F.greatest(F.least(F.pmod(t, F.lit(DAY)) - hour * HOUR, F.lit(HOUR)), F.lit(0))
    used = touched.groupBy("station_id", hour.cast("int").alias("hour")).agg(
        F.sum(F.col("docked") * (up_to(end) - up_to(first))).alias("seconds"), F.max("docked").alias("peak"))
    all_hours = used.select("station_id").distinct().select("station_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    docks = latest_station_rows(clean_london_stations(read_table(spark, base_dir, "london_stations"))).select("station_id", "docking_points")
    return all_hours.join(used, ["station_id", "hour"], "left").join(broadcast_if_small(docks), "station_id", "left").select(
        "station_id", "hour", "docking_points",
        (F.coalesce("seconds", F.lit(0)) / (HOUR * (days["last"] - days["first"] + 1))).alias("mean_docked"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_docked"))


def daily_area_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a sketch of the bikes that left each London area on each day: (area, day, bikes)."""
    stations = clean_london_stations(read_table(spark, base_dir, "london_stations"))
    areas = stations.groupBy(F.col("DockingStationID").alias("StartStationId")).agg(F.max(F.struct(
        F.col("InstallationDate").isNotNull(), "InstallationDate", "Latitude", "Longitude", "NumberDockingPoints",
        "VillageLocality")).getField("VillageLocality").alias("area"))
    journeys = clean_london_journeys(read_table(spark, base_dir, "london_journeys")).where(
        F.col("BikeId").isNotNull() & F.col("StartDate").isNotNull())
    sketches = (journeys.join(broadcast_if_small(areas), "StartStationId", "left").groupBy("area", F.col("StartDate").alias("day"))
                .agg(F.hll_sketch_agg("BikeId", SKETCH_BITS).alias("bikes")))
    return write_new_table(spark, sketches, "daily_area_bikes")


def distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Different bikes per area in every month and year, from stored daily sketches alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year")])
    return (sketches.select("area", F.inline(periods), "bikes").groupBy("area", "period", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("approx_bikes")))


def distinct_bikes_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many different bikes left each London area in every month and year, about 1 % off at most times."""
    return distinct_bikes(daily_area_sketches(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
STATION_DOCKS_IN_USE_SQL = f"""
WITH hires AS (SELECT *, CAST(StartDate AS DATE) AS day FROM {HIRE_PAIRS_SQL}),
days AS (SELECT min(day) AS first, max(day) AS last, date_diff('day', min(day), max(day)) + 1 AS n FROM hires),
stays AS (
  SELECT StartStationId AS station_id, greatest(prev_end_date, CAST(first AS TIMESTAMP)) AS a, StartDate AS b FROM hires, days
  WHERE pos > 1 AND prev_end_station = StartStationId AND StartDate > prev_end_date AND StartDate > first),
hours AS (
  SELECT station_id, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h FROM stays),
used AS (
  SELECT station_id, hour(h) AS hour, sum(epoch(least(b, h + INTERVAL 1 HOUR)) - epoch(greatest(a, h))) AS seconds FROM hours GROUP BY ALL),
moments AS (SELECT DISTINCT station_id, greatest(a, h) AS t FROM hours),
counts AS (
  SELECT m.station_id, m.t, count(*) AS n FROM moments m JOIN stays s ON s.station_id = m.station_id AND s.a <= m.t AND s.b > m.t GROUP BY ALL),
peaks AS (SELECT station_id, hour(t) AS hour, max(n) AS peak FROM counts GROUP BY ALL)
SELECT u.station_id, CAST(x.hour AS INTEGER) AS hour, docking_points, coalesce(seconds, 0) / (3600 * n) AS mean_docked,
       coalesce(peak, 0) AS peak_docked
FROM (SELECT DISTINCT station_id FROM stays) u CROSS JOIN (SELECT unnest(range(24)) AS hour) x CROSS JOIN days
LEFT JOIN used ON used.station_id = u.station_id AND used.hour = x.hour
LEFT JOIN peaks ON peaks.station_id = u.station_id AND peaks.hour = x.hour
LEFT JOIN {LATEST_STATIONS_SQL} l ON l.station_id = u.station_id"""
