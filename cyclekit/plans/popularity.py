"""Station popularity: every station name ranked by trips, and who rides from where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclekit.plans.trips import UNIFIED_TRIPS_SUBQUERY_SQL, load_unified_trips
from cyclekit.sources.tables import read_table


def station_popularity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every start and end station name of both cities, ranked by trips.

    Both sides are counted in one scan with a map-side combine; the ranking
    window runs over one row per station name.  Ties go to the smaller name
    in binary order, null last.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_station_name").alias("station_name"))
                      for side in ("start", "end")])
    counts = (load_unified_trips(spark, base_dir).select("city", F.inline(sides))
              .groupBy("city", "side", "station_name").agg(F.count(F.lit(1)).alias("n_trips")))
    order = Window.partitionBy("city", "side").orderBy(F.desc("n_trips"), F.asc_nulls_last("station_name"))
    return counts.select("city", "side", F.row_number().over(order).alias("rank"), "station_name", "n_trips")


def casual_share_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members, casual riders and the casual share per Washington start station.

    Other or missing member types count as trips only.
    """
    counts = (read_table(spark, base_dir, "washington_trips")
              .groupBy(F.col("start_station_number").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("n_trips"),
                   F.count_if(F.col("member_type") == "Member").alias("n_members"),
                   F.count_if(F.col("member_type") == "Casual").alias("n_casual")))
    known = F.col("n_members") + F.col("n_casual")
    return counts.withColumn("casual_share", F.when(known > 0, F.col("n_casual") / known))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
STATION_POPULARITY_RANKING_SQL = f"""
SELECT city, side, row_number() OVER (PARTITION BY city, side ORDER BY n_trips DESC, station_name NULLS LAST) AS rank,
       station_name, n_trips
FROM (SELECT city, 'start' AS side, start_station_name AS station_name, count(*) AS n_trips
      FROM {UNIFIED_TRIPS_SUBQUERY_SQL} GROUP BY ALL
      UNION ALL
      SELECT city, 'end', end_station_name, count(*) FROM {UNIFIED_TRIPS_SUBQUERY_SQL} GROUP BY ALL)"""

CASUAL_SHARE_BY_STATION_SQL = """
SELECT start_station_number AS station_id, count(*) AS n_trips,
       count(*) FILTER (WHERE member_type = 'Member') AS n_members,
       count(*) FILTER (WHERE member_type = 'Casual') AS n_casual,
       count(*) FILTER (WHERE member_type = 'Casual')
         / nullif(count(*) FILTER (WHERE member_type IN ('Member', 'Casual')), 0) AS casual_share
FROM washington_trips GROUP BY 1"""
