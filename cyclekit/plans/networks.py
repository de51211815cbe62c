"""Station networks: importance in the journey flow graph and connected station groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.operators.graph import connected_components, weighted_pagerank
from cyclekit.plans.trips import load_unified_trips
from cyclekit.sources.tables import read_table


def station_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of London stations over journey counts between them (self-loops included)."""
    j = read_table(spark, base_dir, "london_journeys").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = j.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))
    ranks = weighted_pagerank(edges, "src", "dst", "w")
    return ranks.select(F.col("id").cast("int").alias("station_id"), "score")


def station_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, groups of stations linked by at least one trip in either direction."""
    trips = load_unified_trips(spark, base_dir).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = trips.select("city", F.col("start_station_id").alias("a"),
                         F.col("end_station_id").alias("b")).distinct()
    comps = connected_components(edges, "a", "b", groups=["city"])
    return comps.select("city", F.col("id").cast("int").alias("station_id"),
                        F.col("component_id").cast("int").alias("component_id"))


def station_pagerank_washington(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of Washington terminals over trip counts between them (self-loops included)."""
    t = read_table(spark, base_dir, "washington_trips").where(
        F.col("start_station_number").isNotNull() & F.col("end_station_number").isNotNull())
    edges = t.groupBy(F.col("start_station_number").alias("src"),
                      F.col("end_station_number").alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    ranks = weighted_pagerank(edges, "src", "dst", "w")
    return ranks.select(F.col("id").cast("int").alias("station_id"), "score")
