"""Fleet management: bikes due for service, bikes never returned, and bikes on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.functions.dates import seconds_between
from cyclekit.operators.sequences import with_previous
from cyclekit.operators.timeseries import fill_days
from cyclekit.plans.bikes import LONDON_JOURNEYS_DEDUP_SQL, load_dedup_journeys
from cyclekit.sources.tables import read_table

LONG_GAP_S = 14 * 24 * 3600
SERVICE_AFTER_S = 50 * 3600


def _hires(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_dedup_journeys(spark, base_dir).where("BikeId is not null and StartDate is not null")


def bike_service_due(spark: SparkSession, base_dir: str, long_gap_s: int = LONG_GAP_S,
                     service_after_s: int = SERVICE_AFTER_S) -> DataFrame:
    """London bikes ridden for more than ``service_after_s`` since their last long idle gap.

    A gap runs from the end of a hire to the start of the bike's next one; a
    hire without an end time leaves its gap unknown, which is not long.
    Bikes without a long gap count all their hires.
    """
    hires = _hires(spark, base_dir)
    gaps = with_previous(hires, "BikeId", ["StartDate", "RentalId"], F.to_date("StartDate"), ["EndDate"])
    rested = (gaps.where(seconds_between("prev.EndDate", "StartDate") >= long_gap_s)
              .groupBy("BikeId").agg(F.max(F.struct("StartDate", "RentalId")).alias("first")))
    counted = (hires.join(rested, "BikeId", "left")
               .where(F.col("first").isNull() | (F.struct("StartDate", "RentalId") >= F.col("first"))))
    return (counted.groupBy(F.col("BikeId").alias("bike_id"))
            .agg(F.min("StartDate").alias("since"), F.count(F.lit(1)).alias("n_hires"),
                 F.sum("Duration").alias("ride_time_s"))
            .where(F.col("ride_time_s") > service_after_s))


def unreturned_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """London bikes whose latest hire has no end station, and the days since then.

    Days are counted to the date of the latest hire of any bike.
    """
    last = (_hires(spark, base_dir).groupBy(F.col("BikeId").alias("bike_id"))
            .agg(F.max(F.struct("StartDate", "RentalId", "EndStationId", "StartStationId", "StartStationName"))
                 .alias("hire")))
    latest = last.agg(F.max("hire.StartDate")).scalar()
    return last.where("hire.EndStationId is null").select(
        "bike_id", F.col("hire.RentalId").alias("rental_id"), F.col("hire.StartDate").alias("start_time"),
        F.col("hire.StartStationId").alias("start_station_id"),
        F.col("hire.StartStationName").alias("start_station_name"),
        F.date_diff(F.to_date(latest), F.to_date("hire.StartDate")).alias("days_missing"))


def daily_peaks(trips: DataFrame) -> DataFrame:
    """The most ``trips`` (city, StartDate, EndDate) under way at one moment of each day, and the first such moment.

    Starts and ends are summed per moment first.  Each day then begins with
    the trips carried over from the days before, so the running count is
    taken day by day and never over a whole city at once.
    """
    changes = trips.where(F.col("EndDate") > F.col("StartDate")).select("city", F.inline(F.array(
        F.struct(F.col("StartDate").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("EndDate").alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("city", "at").agg(F.sum("change").alias("change"))
    daily = changes.groupBy("city", F.to_date("at").alias("trip_date")).agg(F.sum("change").alias("change"))
    before = Window.partitionBy("city").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = fill_days(daily, ["city"], "trip_date", ["change"]).select(
        "city", F.col("trip_date").cast("timestamp_ntz").alias("at"),
        F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"))
    # rows of the same moment, as carried trips and starts at midnight, share one running count
    so_far = Window.partitionBy("city", "trip_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = (moments.unionByName(carried).withColumn("trip_date", F.to_date("at"))
               .withColumn("under_way", F.sum("change").over(so_far)))
    # the days are in order of time already, so the first highest count needs no second sort
    return (running.groupBy("city", "trip_date")
            .agg(F.min(F.struct((-F.col("under_way")).alias("negative"), "at")).alias("peak")).where("peak.negative < 0")
            .select("city", "trip_date", (-F.col("peak.negative")).alias("peak_trips"), F.col("peak.at").alias("peak_time")))


def peak_bikes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most trips under way at one moment of each day and city, and the first such moment.

    Each city is counted on its own, so that no task holds moments of both.
    """
    london = load_dedup_journeys(spark, base_dir).select(F.lit("london").alias("city"), "StartDate", "EndDate")
    washington = (read_table(spark, base_dir, "washington_trips").distinct()
                  .select(F.lit("washington").alias("city"), F.col("start_date").alias("StartDate"), F.col("end_date").alias("EndDate")))
    return daily_peaks(london).unionByName(daily_peaks(washington))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
_HIRES_SQL = f"(SELECT * FROM ({LONDON_JOURNEYS_DEDUP_SQL}) WHERE BikeId IS NOT NULL AND StartDate IS NOT NULL)"

BIKE_SERVICE_DUE_SQL = f"""
WITH gaps AS (
  SELECT *, epoch(StartDate) - epoch(lag(EndDate) OVER (PARTITION BY BikeId ORDER BY StartDate, RentalId)) AS gap_s
  FROM {_HIRES_SQL}),
stretches AS (
  SELECT *, count(*) FILTER (WHERE gap_s >= {LONG_GAP_S})
              OVER (PARTITION BY BikeId ORDER BY StartDate, RentalId) AS stretch FROM gaps),
latest AS (SELECT *, max(stretch) OVER (PARTITION BY BikeId) AS last_stretch FROM stretches)
SELECT BikeId AS bike_id, min(StartDate) AS since, count(*) AS n_hires, sum(Duration) AS ride_time_s
FROM latest WHERE stretch = last_stretch GROUP BY 1 HAVING sum(Duration) > {SERVICE_AFTER_S}"""

UNRETURNED_BIKES_SQL = f"""
SELECT BikeId AS bike_id, RentalId AS rental_id, StartDate AS start_time, StartStationId AS start_station_id,
       StartStationName AS start_station_name, date_diff('day', CAST(StartDate AS DATE), latest) AS days_missing
FROM (SELECT *, row_number() OVER (PARTITION BY BikeId ORDER BY StartDate DESC, RentalId DESC) AS place,
             CAST(max(StartDate) OVER () AS DATE) AS latest FROM {_HIRES_SQL})
WHERE place = 1 AND EndStationId IS NULL"""

PEAK_BIKES_IN_USE_SQL = f"""
WITH trips AS (
  SELECT 'london' AS city, StartDate AS s, EndDate AS e FROM ({LONDON_JOURNEYS_DEDUP_SQL}) WHERE EndDate > StartDate
  UNION ALL
  SELECT 'washington', start_date, end_date FROM (SELECT DISTINCT * FROM washington_trips)
  WHERE end_date > start_date),
moments AS (
  SELECT city, s AS moment FROM trips
  UNION
  SELECT city, unnest(generate_series(date_trunc('day', min(s)), max(e), INTERVAL 1 DAY)) FROM trips GROUP BY city),
counts AS (
  SELECT m.city, m.moment, count(*) AS n FROM moments m JOIN trips t ON t.city = m.city AND t.s <= m.moment AND t.e > m.moment
  GROUP BY ALL)
SELECT city, CAST(moment AS DATE) AS trip_date, n AS peak_trips, moment AS peak_time FROM counts
QUALIFY row_number() OVER (PARTITION BY city, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""
