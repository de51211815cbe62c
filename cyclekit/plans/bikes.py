"""Fleet jobs: one row per rental, bike usage, relocations and idle time.

Repeated exports are removed first (``london_journeys_dedup``), choosing
for each rental id the row with the longest duration; the other jobs work
on that table.  Consecutive hires of a bike are paired with the skew-safe
``with_previous`` operator, so a bike with a very large number of hires
does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import seconds_between
from cyclekit.operators.sequences import with_previous
from cyclekit.plans.cleaning import LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL, clean_london_journeys
from cyclekit.sources.schemas import LONDON_JOURNEY_COLUMNS
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table


def dedup_rentals(journeys_clean: DataFrame) -> DataFrame:
    """One row per RentalId: the row with the largest Duration (null lowest).

    The choice is one aggregation with a map-side combine: the maximum of a
    struct that starts with the duration and carries the whole row, so the
    output is always one of the rental's own rows, never a blend.
    """
    others = [c for c in LONDON_JOURNEY_COLUMNS if c not in ("RentalId", "Duration")]
    best = journeys_clean.groupBy("RentalId").agg(F.max(F.struct(
        F.col("Duration").isNotNull().alias("__has"), "Duration", *others)).alias("r"))
    return best.select("RentalId", *[F.col(f"r.{c}").alias(c) for c in LONDON_JOURNEY_COLUMNS[1:]])


def load_dedup_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "london_journeys")
    return dedup_rentals(clean_london_journeys(raw, keep_time=True))


def london_journeys_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the de-duplicated journeys (with times) and return them."""
    return write_new_table(spark, load_dedup_journeys(spark, base_dir), "london_journeys_dedup")


def bike_usage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bike: hires, total ride seconds, first and last hire start."""
    j = load_dedup_journeys(spark, base_dir).where(F.col("BikeId").isNotNull())
    return j.groupBy(F.col("BikeId").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("n_hires"),
        F.sum("Duration").cast("bigint").alias("total_duration_s"),
        F.min("StartDate").alias("first_start"),
        F.max("StartDate").alias("last_start"),
    )


def consecutive_hires(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hire of a bike with its previous hire (``prev``), in start-time order."""
    j = load_dedup_journeys(spark, base_dir).where(
        F.col("BikeId").isNotNull() & F.col("StartDate").isNotNull())
    return with_previous(j, "BikeId", ["StartDate", "RentalId"], F.to_date("StartDate"),
                         ["RentalId", "EndStationId", "EndDate"])


def bike_relocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive hires where the bike starts away from where it was returned."""
    pairs = consecutive_hires(spark, base_dir).where(
        F.col("prev.EndStationId").isNotNull()
        & (F.col("prev.EndStationId") != F.col("StartStationId")))
    return pairs.select(
        F.col("BikeId").alias("bike_id"),
        F.col("prev.RentalId").alias("prev_rental_id"),
        F.col("RentalId").alias("next_rental_id"),
        F.col("prev.EndStationId").alias("from_station_id"),
        F.col("StartStationId").alias("to_station_id"),
        seconds_between("prev.EndDate", "StartDate").alias("gap_s"),
    )


def bike_idle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle seconds between consecutive hires, summarised per bike (negative = overlap)."""
    pairs = consecutive_hires(spark, base_dir).where(F.col("prev.EndDate").isNotNull())
    gaps = pairs.select(F.col("BikeId").alias("bike_id"),
                        seconds_between("prev.EndDate", "StartDate").alias("gap_s"))
    return gaps.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.max("gap_s").alias("max_gap_s"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.count(F.when(F.col("gap_s") < 0, 1)).alias("n_negative"),
    )


def duplicate_rental_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental ids on more than one row, how many distinct versions they have, and if all agree."""
    raw = read_table(spark, base_dir, "london_journeys")
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_id = versions.groupBy("rental_id").agg(
        F.sum("__c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (per_id.where(F.col("n_rows") > 1)
            .withColumn("identical", F.col("n_versions") == 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
# The chosen row per rental follows the same order as the struct maximum above.
LONDON_JOURNEYS_DEDUP_SQL = f"""
SELECT RentalId, Duration, BikeId, EndDate, EndStationId, EndStationName, StartDate, StartStationId,
       StartStationName FROM (
  SELECT *, row_number() OVER (
      PARTITION BY RentalId
      ORDER BY Duration IS NOT NULL DESC, Duration DESC NULLS LAST, BikeId DESC NULLS LAST,
               EndDate DESC NULLS LAST, EndStationId DESC NULLS LAST, EndStationName DESC NULLS LAST,
               StartDate DESC NULLS LAST, StartStationId DESC NULLS LAST,
               StartStationName DESC NULLS LAST) AS rn
  FROM ({LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL}))
WHERE rn = 1"""

BIKE_USAGE_SUMMARY_SQL = f"""
SELECT BikeId AS bike_id, count(*) AS n_hires, CAST(sum(Duration) AS BIGINT) AS total_duration_s,
       min(StartDate) AS first_start, max(StartDate) AS last_start
FROM ({LONDON_JOURNEYS_DEDUP_SQL}) WHERE BikeId IS NOT NULL GROUP BY 1"""

HIRE_PAIRS_SQL = f"""(
SELECT BikeId, RentalId, StartDate, StartStationId,
       lag(RentalId) OVER w AS prev_rental_id, lag(EndStationId) OVER w AS prev_end_station,
       lag(EndDate) OVER w AS prev_end_date, row_number() OVER w AS pos
FROM ({LONDON_JOURNEYS_DEDUP_SQL})
WHERE BikeId IS NOT NULL AND StartDate IS NOT NULL
WINDOW w AS (PARTITION BY BikeId ORDER BY StartDate, RentalId))"""

BIKE_RELOCATIONS_SQL = f"""
SELECT BikeId AS bike_id, prev_rental_id, RentalId AS next_rental_id, prev_end_station AS from_station_id,
       StartStationId AS to_station_id,
       CAST(epoch(StartDate) - epoch(prev_end_date) AS BIGINT) AS gap_s
FROM {HIRE_PAIRS_SQL}
WHERE pos > 1 AND prev_end_station IS NOT NULL AND prev_end_station <> StartStationId"""

BIKE_IDLE_GAPS_SQL = f"""
SELECT bike_id, count(*) AS n_gaps, max(gap_s) AS max_gap_s, avg(gap_s) AS mean_gap_s,
       count(*) FILTER (WHERE gap_s < 0) AS n_negative
FROM (SELECT BikeId AS bike_id, CAST(epoch(StartDate) - epoch(prev_end_date) AS BIGINT) AS gap_s
      FROM {HIRE_PAIRS_SQL} WHERE pos > 1 AND prev_end_date IS NOT NULL)
GROUP BY 1"""

DUPLICATE_RENTAL_REPORT_SQL = """
WITH v AS (SELECT rental_id, count(*) AS c FROM london_journeys
           GROUP BY rental_id, duration, bike_id, end_date, end_station_id, end_station_name, start_date,
                    start_station_id, start_station_name)
SELECT rental_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) = 1 AS identical
FROM v GROUP BY 1 HAVING sum(c) > 1"""
