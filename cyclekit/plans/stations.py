"""Station-level jobs: flows between stations, station lists against trips, geography.

Trip tables are large and station lists are small and bounded (one row per
docking station).  Every job first reduces the trips to one row per
station (or station pair, or station and day) with a map-side combine and
only then joins the station list, so joins see aggregates on both sides;
the station lookups are broadcast after a size check.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.functions.geo import haversine_km
from cyclekit.operators.joins import broadcast_if_small
from cyclekit.operators.profile import rank_rows
from cyclekit.operators.spatial import nearest_neighbours
from cyclekit.functions.dates import duckdb_day_first_date
from cyclekit.plans.cleaning import (
    LONDON_JOURNEYS_CLEAN_SQL,
    LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL,
    LONDON_STATIONS_CLEAN_SQL,
    clean_london_holidays,
    clean_london_journeys,
    clean_london_stations,
)
from cyclekit.plans.trips import UNIFIED_TRIPS_SUBQUERY_SQL, load_unified_trips
from cyclekit.sources.tables import read_table


def _journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "london_journeys")


def _clean_journeys(spark: SparkSession, base_dir: str, keep_time: bool = False) -> DataFrame:
    return clean_london_journeys(_journeys(spark, base_dir), keep_time=keep_time)


def _clean_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_london_stations(read_table(spark, base_dir, "london_stations"))


def latest_station_rows(stations_clean: DataFrame) -> DataFrame:
    """One row per station id: its last-installed row (null installation dates lowest).

    Returns (station_id, installation_date, latitude, longitude, docking_points).
    """
    latest = stations_clean.groupBy(F.col("DockingStationID").alias("station_id")).agg(
        F.max(F.struct(
            F.col("InstallationDate").isNotNull().alias("has_date"),
            F.col("InstallationDate").alias("installation_date"),
            F.col("Latitude").alias("latitude"),
            F.col("Longitude").alias("longitude"),
            F.col("NumberDockingPoints").alias("docking_points"),
        )).alias("r"))
    return latest.select("station_id", "r.installation_date", "r.latitude", "r.longitude",
                         "r.docking_points")


# --------------------------------------------------------------- flows
def od_flows(journeys: DataFrame) -> DataFrame:
    """Journeys and mean duration per (start_station_id, end_station_id), raw columns."""
    pairs = journeys.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return pairs.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("duration").alias("avg_duration_s"))


def od_flow_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journeys and mean duration per London origin-destination station pair."""
    return od_flows(_journeys(spark, base_dir))


def top_routes_london(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The busiest routes between two different stations, ranked 1..k."""
    flows = od_flows(_journeys(spark, base_dir)).where(
        F.col("start_station_id") != F.col("end_station_id"))
    order = [F.col("n_trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    return rank_rows(flows, order, k, ["start_station_id", "end_station_id", "n_trips"])


def station_daily_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station and day.

    Each journey yields a departure and an arrival event; both are counted in
    one grouped aggregation, so the trips are shuffled once.
    """
    j = _clean_journeys(spark, base_dir)
    events = j.select(F.inline(F.array(
        F.struct(F.col("StartStationId").alias("station_id"), F.col("StartDate").alias("flow_date"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("EndStationId").alias("station_id"), F.col("EndDate").alias("flow_date"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("station_id").isNotNull() & F.col("flow_date").isNotNull())
    flow = events.groupBy("station_id", "flow_date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


# -------------------------------------------------------------- station names
def station_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids seen under more than one exact name, with each name's uses."""
    j = _journeys(spark, base_dir)
    pairs = j.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("station_name")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("station_name")),
    ))).where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    uses = pairs.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("n_uses"))
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return uses.withColumn("n_names", names).where(F.col("n_names") >= 2)


def station_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day each exact start-station name was used, per station id."""
    j = _clean_journeys(spark, base_dir).where(F.col("StartDate").isNotNull())
    return j.groupBy(F.col("StartStationId").alias("station_id"),
                     F.col("StartStationName").alias("station_name")).agg(
        F.min("StartDate").alias("first_used"), F.max("StartDate").alias("last_used"),
        F.count(F.lit(1)).alias("n_trips"))


def monthly_station_rank(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The busiest start stations of each month by dense rank, ties included."""
    j = _clean_journeys(spark, base_dir).where(F.col("StartDate").isNotNull())
    monthly = j.groupBy(F.trunc("StartDate", "month").alias("month"),
                        F.col("StartStationId").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("departures").desc()))
    return monthly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


# ------------------------------------------------------- trips vs station lists
def orphan_station_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids used by trips but missing from the city's station list."""
    trips = load_unified_trips(spark, base_dir)
    sides = trips.select("city", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("name"),
                 F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("name"),
                 F.lit(0).alias("s"), F.lit(1).alias("e")),
    ))).where(F.col("station_id").isNotNull())
    used = sides.groupBy("city", "station_id").agg(
        F.sum("s").cast("bigint").alias("n_starts"), F.sum("e").cast("bigint").alias("n_ends"),
        F.min("name").alias("example_name"))
    known = (read_table(spark, base_dir, "london_stations")
             .select(F.lit("london").alias("city"), F.col("station_id"))
             .unionByName(read_table(spark, base_dir, "washington_terminals")
                          .select(F.lit("washington").alias("city"),
                                  F.col("terminal_number").alias("station_id")))
             .where(F.col("station_id").isNotNull()).distinct())
    return used.join(broadcast_if_small(known), ["city", "station_id"], "left_anti")


def trips_after_station_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Journeys starting at a station on or after its (earliest) recorded removal date."""
    removed = (_clean_stations(spark, base_dir).where(F.col("RemovalDate").isNotNull())
               .groupBy(F.col("DockingStationID").alias("station_id"))
               .agg(F.min("RemovalDate").alias("removal_date")))
    j = _clean_journeys(spark, base_dir).where(F.col("StartDate").isNotNull())
    hits = j.join(broadcast_if_small(removed), j["StartStationId"] == removed["station_id"])
    hits = hits.where(F.col("StartDate") >= F.col("removal_date"))
    return hits.groupBy("station_id", "removal_date").agg(
        F.count(F.lit(1)).alias("n_trips"), F.max("StartDate").alias("last_trip_date"))


def first_use_after_installation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installation date, first journey date and days between, per listed station."""
    stations = (_clean_stations(spark, base_dir)
                .groupBy(F.col("DockingStationID").alias("station_id"))
                .agg(F.min("InstallationDate").alias("installation_date")))
    first = (_clean_journeys(spark, base_dir).where(F.col("StartDate").isNotNull())
             .groupBy(F.col("StartStationId").alias("station_id"))
             .agg(F.min("StartDate").alias("first_trip_date")))
    out = stations.join(first, "station_id", "left")
    return out.withColumn("days_to_first_trip",
                          F.datediff("first_trip_date", "installation_date").cast("int"))


def station_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures per docking point per active day, for every listed station.

    Journeys are reduced to (station, day) counts first, which also gives
    the number of active days without a separate distinct count.
    """
    docks = latest_station_rows(_clean_stations(spark, base_dir)).select("station_id", "docking_points")
    j = _clean_journeys(spark, base_dir)
    per_day = j.groupBy(F.col("StartStationId").alias("station_id"),
                        F.col("StartDate").alias("d")).agg(F.count(F.lit(1)).alias("c"))
    per_station = per_day.groupBy("station_id").agg(
        F.sum("c").cast("bigint").alias("departures"), F.count("d").alias("active_days"))
    out = docks.join(per_station, "station_id", "left").select(
        "station_id", "docking_points",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"))
    denominator = F.col("docking_points") * F.col("active_days")
    return out.withColumn("per_point_per_day",
                          F.when(denominator > 0, F.col("departures") / denominator))


# ------------------------------------------------------------------ geography
def london_trip_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line distance and average speed of each journey with a known end station."""
    coords = broadcast_if_small(
        latest_station_rows(_clean_stations(spark, base_dir)).select("station_id", "latitude", "longitude"))
    j = _journeys(spark, base_dir).where(F.col("end_station_id").isNotNull())
    s = coords.select(F.col("station_id").alias("start_station_id"),
                      F.col("latitude").alias("slat"), F.col("longitude").alias("slon"))
    e = coords.select(F.col("station_id").alias("end_station_id"),
                      F.col("latitude").alias("elat"), F.col("longitude").alias("elon"))
    joined = j.join(s, "start_station_id", "left").join(e, "end_station_id", "left")
    distance = haversine_km(F.col("slat"), F.col("slon"), F.col("elat"), F.col("elon"))
    speed = F.when(F.col("duration") > 0, F.col("distance_km") / (F.col("duration") / 3600.0))
    return (joined.select("rental_id", "start_station_id", "end_station_id", "duration",
                          distance.alias("distance_km"))
            .select("rental_id", "start_station_id", "end_station_id", "distance_km",
                    speed.alias("speed_kmh")))


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each listed station, the nearest other station and its distance."""
    stations = latest_station_rows(_clean_stations(spark, base_dir))
    return nearest_neighbours(stations, "station_id", "latitude", "longitude")


def approx_distinct_bikes_per_station(spark: SparkSession, base_dir: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Per start station: exact trip count and a HyperLogLog estimate of distinct bikes.

    The sketch state per station is fixed in size, so memory does not grow
    with the number of bikes; 1% relative standard error keeps estimates
    well within 5%.
    """
    j = _journeys(spark, base_dir).where(F.col("start_station_id").isNotNull())
    return j.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.approx_count_distinct("bike_id", relative_error).alias("approx_bikes"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
_J_SQL = f"({LONDON_JOURNEYS_CLEAN_SQL})"
_S_SQL = f"({LONDON_STATIONS_CLEAN_SQL})"
LATEST_STATIONS_SQL = f"""(
SELECT station_id, installation_date, latitude, longitude, docking_points FROM (
  SELECT DockingStationID AS station_id, InstallationDate AS installation_date, Latitude AS latitude,
         Longitude AS longitude, NumberDockingPoints AS docking_points,
         row_number() OVER (PARTITION BY DockingStationID
                            ORDER BY InstallationDate IS NOT NULL DESC, InstallationDate DESC NULLS LAST,
                                     Latitude DESC NULLS LAST, Longitude DESC NULLS LAST,
                                     NumberDockingPoints DESC NULLS LAST) AS rn
  FROM {_S_SQL}) WHERE rn = 1)"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt({a} - greatest({a} - 1, 0))))"  # null stays null


OD_FLOW_COUNTS_SQL = """
SELECT start_station_id, end_station_id, count(*) AS n_trips, avg(duration) AS avg_duration_s
FROM london_journeys WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2"""

TOP_ROUTES_LONDON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, n_trips
FROM ({OD_FLOW_COUNTS_SQL}) WHERE start_station_id <> end_station_id
ORDER BY n_trips DESC, start_station_id, end_station_id LIMIT 20"""

STATION_DAILY_FLOW_SQL = f"""
WITH ev AS (SELECT StartStationId AS station_id, StartDate AS flow_date, 1 AS dep, 0 AS arr FROM {_J_SQL}
            UNION ALL SELECT EndStationId, EndDate, 0, 1 FROM {_J_SQL})
SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ev WHERE station_id IS NOT NULL AND flow_date IS NOT NULL GROUP BY 1, 2"""

STATION_NAME_VARIANTS_SQL = """
WITH p AS (SELECT start_station_id AS station_id, start_station_name AS station_name FROM london_journeys
           UNION ALL SELECT end_station_id, end_station_name FROM london_journeys),
     u AS (SELECT station_id, station_name, count(*) AS n_uses FROM p
           WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2)
SELECT station_id, station_name, n_uses, n_names
FROM (SELECT *, count(*) OVER (PARTITION BY station_id) AS n_names FROM u) WHERE n_names >= 2"""

STATION_NAME_HISTORY_SQL = f"""
SELECT StartStationId AS station_id, StartStationName AS station_name, min(StartDate) AS first_used,
       max(StartDate) AS last_used, count(*) AS n_trips
FROM {_J_SQL} WHERE StartDate IS NOT NULL GROUP BY 1, 2"""

MONTHLY_STATION_RANK_SQL = f"""
SELECT * FROM (
  SELECT month, station_id, departures,
         CAST(dense_rank() OVER (PARTITION BY month ORDER BY departures DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', StartDate) AS DATE) AS month, StartStationId AS station_id,
               count(*) AS departures
        FROM {_J_SQL} WHERE StartDate IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

ORPHAN_STATION_REFERENCES_SQL = f"""
WITH s AS (SELECT city, start_station_id AS station_id, start_station_name AS name, 1 AS st, 0 AS en
           FROM {UNIFIED_TRIPS_SUBQUERY_SQL}
           UNION ALL SELECT city, end_station_id, end_station_name, 0, 1 FROM {UNIFIED_TRIPS_SUBQUERY_SQL}),
     known AS (SELECT 'london' AS city, station_id FROM london_stations
               UNION SELECT 'washington', terminal_number FROM washington_terminals)
SELECT city, station_id, CAST(sum(st) AS BIGINT) AS n_starts, CAST(sum(en) AS BIGINT) AS n_ends,
       min(name) AS example_name
FROM s WHERE station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.city = s.city AND k.station_id = s.station_id)
GROUP BY 1, 2"""

TRIPS_AFTER_STATION_REMOVAL_SQL = f"""
WITH r AS (SELECT DockingStationID AS station_id, min(RemovalDate) AS removal_date FROM {_S_SQL}
           WHERE RemovalDate IS NOT NULL GROUP BY 1)
SELECT r.station_id, r.removal_date, count(*) AS n_trips, max(j.StartDate) AS last_trip_date
FROM {_J_SQL} j JOIN r ON j.StartStationId = r.station_id
WHERE j.StartDate IS NOT NULL AND j.StartDate >= r.removal_date GROUP BY 1, 2"""

FIRST_USE_AFTER_INSTALLATION_SQL = f"""
WITH s AS (SELECT DockingStationID AS station_id, min(InstallationDate) AS installation_date
           FROM {_S_SQL} GROUP BY 1),
     f AS (SELECT StartStationId AS station_id, min(StartDate) AS first_trip_date
           FROM {_J_SQL} WHERE StartDate IS NOT NULL GROUP BY 1)
SELECT s.station_id, s.installation_date, f.first_trip_date,
       CAST(f.first_trip_date - s.installation_date AS INTEGER) AS days_to_first_trip
FROM s LEFT JOIN f ON f.station_id = s.station_id"""

STATION_UTILISATION_SQL = f"""
WITH d AS (SELECT StartStationId AS station_id, count(*) AS departures,
                  count(DISTINCT StartDate) AS active_days FROM {_J_SQL} GROUP BY 1)
SELECT l.station_id, l.docking_points, coalesce(d.departures, 0) AS departures,
       coalesce(d.active_days, 0) AS active_days,
       CASE WHEN l.docking_points * coalesce(d.active_days, 0) > 0
            THEN d.departures / (l.docking_points * d.active_days) END AS per_point_per_day
FROM {LATEST_STATIONS_SQL} l LEFT JOIN d ON d.station_id = l.station_id"""

LONDON_TRIP_SPEED_SQL = f"""
WITH x AS (SELECT j.rental_id, j.start_station_id, j.end_station_id, j.duration,
                  {_haversine_sql('s.latitude', 's.longitude', 'e.latitude', 'e.longitude')} AS distance_km
           FROM london_journeys j
           LEFT JOIN {LATEST_STATIONS_SQL} s ON s.station_id = j.start_station_id
           LEFT JOIN {LATEST_STATIONS_SQL} e ON e.station_id = j.end_station_id
           WHERE j.end_station_id IS NOT NULL)
SELECT rental_id, start_station_id, end_station_id, distance_km,
       CASE WHEN duration > 0 THEN distance_km / (duration / 3600.0) END AS speed_kmh
FROM x"""

NEAREST_STATION_SQL = f"""
WITH s AS (SELECT * FROM {LATEST_STATIONS_SQL} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
           AND NOT isnan(latitude) AND NOT isnan(longitude)),
     p AS (SELECT a.station_id, b.station_id AS nearest_id,
                  {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
           FROM s a JOIN s b ON a.station_id <> b.station_id)
SELECT station_id, nearest_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, nearest_id) AS rn FROM p)
WHERE rn = 1"""


# ------------------------------------------------------------- rebalancing
AM_PEAK_HOURS = (7, 8, 9)
PM_PEAK_HOURS = (16, 17, 18)


def peak_imbalance_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday peak-hour imbalance per London station, the work list for rebalancing crews.

    For working-day (Monday to Friday) journeys with parsed times: departures
    and arrivals in the morning peak (07:00-09:59) and evening peak
    (16:00-18:59), by the start and end station and hour.  ``am_net`` and
    ``pm_net`` are arrivals minus departures; a station that empties in the
    morning (negative) needs bikes before the peak.  One row per station
    with any peak activity.
    """
    j = clean_london_journeys(_journeys(spark, base_dir), keep_time=True)

    def side(station: str, time: str, is_dep: int):
        hour = F.hour(time)
        weekday = F.weekday(time) <= 4
        return j.select(
            F.col(station).alias("station_id"),
            F.when(weekday & hour.isin(*AM_PEAK_HOURS), "am")
            .when(weekday & hour.isin(*PM_PEAK_HOURS), "pm").alias("peak"),
            F.lit(is_dep).alias("dep"), F.lit(1 - is_dep).alias("arr"))

    events = side("StartStationId", "StartDate", 1).unionByName(side("EndStationId", "EndDate", 0))
    events = events.where(F.col("station_id").isNotNull() & F.col("peak").isNotNull())
    per = events.groupBy("station_id").agg(*[
        F.sum(F.when(F.col("peak") == p, F.col(k)).otherwise(0)).cast("bigint").alias(f"{p}_{name}")
        for p in ("am", "pm") for k, name in (("dep", "departures"), ("arr", "arrivals"))])
    return per.select(
        "station_id", "am_departures", "am_arrivals",
        (F.col("am_arrivals") - F.col("am_departures")).alias("am_net"),
        "pm_departures", "pm_arrivals",
        (F.col("pm_arrivals") - F.col("pm_departures")).alias("pm_net"))


def holiday_effect_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily departures per London station on public holidays and on working days.

    Days run over the whole journey period (first to last parsed start date)
    and count 0 when a station has no departures; weekends that are not
    holidays are left out.  ``holiday_ratio`` = holiday mean / working-day
    mean (null when the working-day mean is 0): leisure stations score high.
    The per-station day table has one row per station and day, whatever the
    trip volume.
    """
    j = clean_london_journeys(_journeys(spark, base_dir)).where(F.col("StartDate").isNotNull())
    daily = j.groupBy(F.col("StartStationId").alias("station_id"), F.col("StartDate").alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    bounds = j.agg(F.min("StartDate").alias("lo"), F.max("StartDate").alias("hi")).first()
    holidays = (clean_london_holidays(read_table(spark, base_dir, "london_holidays"))
                .where(F.col("Date").isNotNull()).select(F.col("Date").alias("d")).distinct()
                .withColumn("is_holiday", F.lit(True)))
    stations = daily.select("station_id").distinct()
    days = stations.select("station_id", F.explode(F.sequence(F.lit(bounds.lo), F.lit(bounds.hi))).alias("d"))
    days = (days.join(daily, ["station_id", "d"], "left")
            .join(broadcast_if_small(holidays), "d", "left")
            .withColumn("kind", F.when(F.col("is_holiday").isNotNull(), "holiday")
                        .when(F.weekday("d") <= 4, "workday")))
    per = days.where(F.col("kind").isNotNull()).groupBy("station_id").agg(
        F.avg(F.when(F.col("kind") == "holiday", F.coalesce("n", F.lit(0)))).alias("holiday_mean"),
        F.avg(F.when(F.col("kind") == "workday", F.coalesce("n", F.lit(0)))).alias("workday_mean"))
    return per.withColumn("holiday_ratio", F.when(F.col("workday_mean") > 0,
                                                  F.col("holiday_mean") / F.col("workday_mean")))


PEAK_IMBALANCE_STATIONS_SQL = f"""
WITH j AS ({LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL}),
ev AS (SELECT StartStationId AS station_id, StartDate AS t, 1 AS dep, 0 AS arr FROM j
       UNION ALL SELECT EndStationId, EndDate, 0, 1 FROM j),
p AS (SELECT station_id, dep, arr,
             CASE WHEN isodow(t) <= 5 AND hour(t) IN (7, 8, 9) THEN 'am'
                  WHEN isodow(t) <= 5 AND hour(t) IN (16, 17, 18) THEN 'pm' END AS peak
      FROM ev WHERE station_id IS NOT NULL)
SELECT station_id,
       CAST(sum(CASE WHEN peak = 'am' THEN dep ELSE 0 END) AS BIGINT) AS am_departures,
       CAST(sum(CASE WHEN peak = 'am' THEN arr ELSE 0 END) AS BIGINT) AS am_arrivals,
       CAST(sum(CASE WHEN peak = 'am' THEN arr - dep ELSE 0 END) AS BIGINT) AS am_net,
       CAST(sum(CASE WHEN peak = 'pm' THEN dep ELSE 0 END) AS BIGINT) AS pm_departures,
       CAST(sum(CASE WHEN peak = 'pm' THEN arr ELSE 0 END) AS BIGINT) AS pm_arrivals,
       CAST(sum(CASE WHEN peak = 'pm' THEN arr - dep ELSE 0 END) AS BIGINT) AS pm_net
FROM p WHERE peak IS NOT NULL GROUP BY station_id"""

HOLIDAY_EFFECT_BY_STATION_SQL = f"""
WITH j AS (SELECT * FROM {_J_SQL} WHERE StartDate IS NOT NULL),
daily AS (SELECT StartStationId AS station_id, StartDate AS d, count(*) AS n FROM j GROUP BY 1, 2),
b AS (SELECT min(StartDate) AS lo, max(StartDate) AS hi FROM j),
hol AS (SELECT DISTINCT {duckdb_day_first_date('Date')} AS d FROM london_holidays),
days AS (SELECT s.station_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM (SELECT DISTINCT station_id FROM daily) s, b),
k AS (SELECT days.station_id, coalesce(daily.n, 0) AS n,
             CASE WHEN hol.d IS NOT NULL THEN 'holiday' WHEN isodow(days.d) <= 5 THEN 'workday' END AS kind
      FROM days LEFT JOIN daily ON daily.station_id = days.station_id AND daily.d = days.d
      LEFT JOIN hol ON hol.d = days.d)
SELECT station_id, avg(n) FILTER (WHERE kind = 'holiday') AS holiday_mean,
       avg(n) FILTER (WHERE kind = 'workday') AS workday_mean,
       CASE WHEN avg(n) FILTER (WHERE kind = 'workday') > 0
            THEN avg(n) FILTER (WHERE kind = 'holiday') / avg(n) FILTER (WHERE kind = 'workday') END
            AS holiday_ratio
FROM k WHERE kind IS NOT NULL GROUP BY station_id"""
