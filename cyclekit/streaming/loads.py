"""Incremental loads: clean trip files as they arrive and append them to a table.

Each load is a Structured Streaming query over a folder of parquet files
with a declared schema.  Progress (which files were read) and output
commits live in a checkpoint folder on shared storage, so a stopped or
failed load resumes where it left off: no file is read twice and no
committed row is written twice.  ``trigger(availableNow=True)`` processes
everything present and stops, which suits scheduled runs; the same query
can run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cyclekit.plans.cleaning import clean_london_journeys, rename_washington_trips
from cyclekit.sources.tables import read_table_stream

# Row ids within one micro-batch use the lower bits; 2**40 rows per batch is far above any batch.
_ROWS_PER_BATCH_BITS = 40


def read_target(spark: SparkSession, target_path: str, schema) -> DataFrame:
    """The rows committed to ``target_path`` so far; empty (with ``schema``) before the first batch."""
    try:
        return spark.read.schema(schema).parquet(target_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_london_journeys(spark: SparkSession, source_dir: str, target_path: str,
                         checkpoint_path: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean newly arrived London journey files (times kept) and append them to ``target_path``.

    The parquet file sink commits each micro-batch atomically in its own log,
    which readers of ``target_path`` honour, so a restart never exposes a
    half-written batch or repeats a committed one.
    """
    raw = read_table_stream(spark, source_dir, "london_journeys", file_glob, max_files_per_trigger)
    cleaned = clean_london_journeys(raw, keep_time=True)
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(target_path))
    run_available(query)
    return read_target(spark, target_path, cleaned.schema)


def load_washington_trips(spark: SparkSession, source_dir: str, target_path: str,
                          checkpoint_path: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived Washington trips with a TripID unique across all loads.

    Each micro-batch is written to its own folder ``batch_id=<n>`` with
    overwrite, so a batch replayed after a failure replaces its own earlier
    attempt instead of adding to it.  The id is the batch number in the
    high bits and the row's position in the batch in the low bits; the
    position comes from per-partition counts (one small row per partition)
    and a running offset, so ids never collide across batches or restarts.
    """
    raw = read_table_stream(spark, source_dir, "washington_trips", file_glob, max_files_per_trigger)
    renamed = rename_washington_trips(raw)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("*", F.spark_partition_id().alias("__pid"),
                              F.monotonically_increasing_id().alias("__mid")).persist()
        sizes = tagged.groupBy("__pid").count().collect()
        offsets, running = {}, 0
        for row in sorted(sizes, key=lambda r: r["__pid"]):
            offsets[row["__pid"]] = running
            running += row["count"]
        offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
            if offsets else F.create_map(F.lit(0), F.lit(0))
        row_in_partition = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
        trip_id = (F.lit(batch_id).cast("long") * F.lit(1 << _ROWS_PER_BATCH_BITS)
                   + F.element_at(offset_map, F.col("__pid")) + row_in_partition)
        out = tagged.withColumn("TripID", trip_id).drop("__pid", "__mid")
        out.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")
        tagged.unpersist()

    query = (renamed.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    run_available(query)
    schema = renamed.withColumn("TripID", F.lit(0).cast("long")).schema
    return read_batches(spark, target_path, schema).drop("batch_id")


def read_batches(spark: SparkSession, target_path: str, schema=None) -> DataFrame:
    """Read a table written as one ``batch_id=<n>`` folder per micro-batch.

    With ``schema`` (the columns written), a table with no batch yet reads as empty.
    """
    try:
        return spark.read.option("basePath", target_path).parquet(f"{target_path}/batch_id=*")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema.add("batch_id", "long"))


def dedup_journey_stream(spark: SparkSession, source_dir: str, target_path: str,
                         checkpoint_path: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct raw journey row once, dropping repeated exports across batches.

    All nine columns form the de-duplication key (nulls equal), so rows that
    share a rental id but differ anywhere are all kept.  The set of rows
    seen is streaming state in the checkpoint, spread over the shuffle
    partitions by a hash of the row; it grows with the number of distinct
    rows, so long-running deployments should use the RocksDB state store.
    """
    raw = read_table_stream(spark, source_dir, "london_journeys", file_glob, max_files_per_trigger)
    distinct_rows = raw.dropDuplicates()
    query = (distinct_rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(target_path))
    run_available(query)
    return read_target(spark, target_path, raw.schema)
