"""Running hourly aggregates over trip streams.

Counts per station and clock hour are kept as streaming state and emitted
in update mode: each micro-batch writes only the (station, hour) rows it
changed, to its own ``batch_id=<n>`` folder (overwritten if the batch is
replayed).  The current table is the latest value of each key across those
folders, so the results form an updatable table without an external
database.  Rows count in their own hour however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import as_utc, from_utc
from cyclekit.plans.cleaning import clean_london_journeys
from cyclekit.sources.tables import read_table_stream
from cyclekit.streaming.loads import read_batches, read_target, run_available


def _write_updates(target_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")
    return write


def latest_values(spark: SparkSession, target_path: str, keys: list[str], schema=None) -> DataFrame:
    """The current table: for each key, the values written by the latest batch."""
    updates = read_batches(spark, target_path, schema)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max(F.struct("batch_id", *values)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def _run_updates(aggregated: DataFrame, target_path: str, checkpoint_path: str) -> None:
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(_write_updates(target_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    run_available(query)


def hourly_station_starts(spark: SparkSession, source_dir: str, target_path: str,
                          checkpoint_path: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of London hire starts per start station and clock hour."""
    raw = read_table_stream(spark, source_dir, "london_journeys", file_glob, max_files_per_trigger)
    starts = clean_london_journeys(raw, keep_time=True).where(F.col("StartDate").isNotNull())
    counts = (starts.groupBy(F.col("StartStationId").alias("station_id"),
                             F.window("StartDate", "1 hour").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n_starts")))
    _run_updates(counts, target_path, checkpoint_path)
    return latest_values(spark, target_path, ["station_id", "window_start"], counts.schema)


def station_net_flow(spark: SparkSession, source_dir: str, target_path: str,
                     checkpoint_path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hourly departures, arrivals and net change per Washington station."""
    raw = read_table_stream(spark, source_dir, "washington_trips", file_glob, max_files_per_trigger)
    events = raw.select(F.inline(F.array(
        F.struct(F.col("start_station_number").alias("station_id"), F.col("start_date").alias("t"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_number").alias("station_id"), F.col("end_date").alias("t"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).where(F.col("station_id").isNotNull() & F.col("t").isNotNull())
    flows = (events.groupBy("station_id", F.window("t", "1 hour").start.alias("window_start"))
             .agg(F.sum("dep").cast("bigint").alias("departures"),
                  F.sum("arr").cast("bigint").alias("arrivals")))
    _run_updates(flows, target_path, checkpoint_path)
    table = latest_values(spark, target_path, ["station_id", "window_start"], flows.schema)
    return table.withColumn("net", F.col("arrivals") - F.col("departures"))


def windowed_starts_with_watermark(spark: SparkSession, source_dir: str, target_path: str,
                                   checkpoint_path: str, lateness: str = "10 days",
                                   file_glob: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly start counts per London station, each emitted once when its hour closes.

    The watermark trails the latest start time seen by ``lateness``; an hour
    is final (and written once, in append mode) when the watermark passes
    its end, and its state is dropped.  Records for hours already final are
    too late and are dropped, which keeps state bounded by the open hours.
    Hours still open when the input ends stay unwritten until later data
    moves the watermark past them.
    """
    raw = read_table_stream(spark, source_dir, "london_journeys", file_glob, max_files_per_trigger)
    starts = clean_london_journeys(raw, keep_time=True).where(F.col("StartDate").isNotNull())
    # watermarks need zoned timestamps: the wall clock is read as UTC, and back again for the result
    events = starts.withColumn("event_time", as_utc("StartDate"))
    counts = (events.withWatermark("event_time", lateness)
              .groupBy(F.col("StartStationId").alias("station_id"),
                       F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_starts"))
              .select("station_id", from_utc("w.start").alias("window_start"),
                      from_utc("w.end").alias("window_end"), "n_starts"))
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(target_path))
    run_available(query)
    return read_target(spark, target_path, counts.schema)
