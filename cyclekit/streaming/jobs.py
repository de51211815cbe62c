"""Streaming jobs over a folder of raw tables, with output and progress under the shared folder.

Each job streams the table's parquet files from ``base_dir``.  Its target table
and checkpoint have a fixed place under ``spark.checkpoint.dir`` for each
source folder, so calling a job again resumes it: only new files are read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cyclekit.session import shared_dir
from cyclekit.sources.tables import stream_path
from cyclekit.streaming import aggregates, loads

# Files per micro-batch: a backfill of many files proceeds in bounded batches.
FILES_PER_BATCH = 1000


def _paths(spark: SparkSession, name: str, base_dir: str) -> tuple[str, str]:
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/cyclekit/streams/{name}/{source}"
    return f"{base}/table", f"{base}/checkpoint"


def london_journeys_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load London journey files as they arrive, cleaned with times, into a table."""
    target, checkpoint = _paths(spark, "london_journeys_incremental_load", base_dir)
    return loads.load_london_journeys(spark, stream_path(base_dir, "london_journeys"), target, checkpoint,
        max_files_per_trigger=FILES_PER_BATCH)


def washington_trips_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load Washington trip files as they arrive, with trip ids unique across runs."""
    target, checkpoint = _paths(spark, "washington_trips_incremental_load", base_dir)
    return loads.load_washington_trips(spark, stream_path(base_dir, "washington_trips"), target, checkpoint,
        max_files_per_trigger=FILES_PER_BATCH)


def streaming_dedup_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each distinct raw London journey row once, dropping repeated exports."""
    target, checkpoint = _paths(spark, "streaming_dedup_journeys", base_dir)
    return loads.dedup_journey_stream(spark, stream_path(base_dir, "london_journeys"), target, checkpoint,
        max_files_per_trigger=FILES_PER_BATCH)


def streaming_hourly_station_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hire starts per London station and clock hour, as an updatable table."""
    target, checkpoint = _paths(spark, "streaming_hourly_station_starts", base_dir)
    return aggregates.hourly_station_starts(spark, stream_path(base_dir, "london_journeys"), target, checkpoint,
        max_files_per_trigger=FILES_PER_BATCH)


def streaming_station_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hourly departures, arrivals and net change per Washington station."""
    target, checkpoint = _paths(spark, "streaming_station_net_flow", base_dir)
    return aggregates.station_net_flow(spark, stream_path(base_dir, "washington_trips"), target, checkpoint,
        max_files_per_trigger=FILES_PER_BATCH)


def streaming_windowed_starts_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly London starts per station, each hour written once when it closes.

    All files present are one batch: their order says nothing about time, and
    a batch of some of them could close hours that others still count in.
    """
    target, checkpoint = _paths(spark, "streaming_windowed_starts_with_watermark", base_dir)
    return aggregates.windowed_starts_with_watermark(
        spark, stream_path(base_dir, "london_journeys"), target, checkpoint)
