"""Streaming loads and aggregates: restarts add nothing twice and lose nothing.

The source folder is built here from the small journey and trip tables, split into
several parquet files that arrive in two rounds.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclekit.plans.cleaning import clean_london_journeys
from cyclekit.sources.tables import read_table
from cyclekit.streaming import aggregates, jobs, loads


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="cyclekit-stream-")
    return {k: f"{base}/{k}" for k in ("source", "target", "checkpoint")}


def _arrive(spark, small, name, folder, parts, which):
    """Place parts ``which`` of table ``name``, split by a stable hash into ``parts`` files,
    as single parquet files directly in ``folder``."""
    raw = read_table(spark, small, name)
    bucket = F.abs(F.xxhash64(*raw.columns)) % parts
    os.makedirs(folder, exist_ok=True)
    for p in which:
        _place(raw.where(bucket == p), f"{folder}/{name}-part{p}.parquet")


def _place(df, path):
    staging = tempfile.mkdtemp(prefix="cyclekit-part-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    [part] = glob.glob(f"{staging}/out/part-*.parquet")
    shutil.move(part, path)


def test_london_load_resumes_without_loss_or_repeats(spark, small, folders):
    src = folders["source"]
    _arrive(spark, small, "london_journeys", src, 3, [0, 1])
    args = (spark, src, folders["target"], folders["checkpoint"], "*.parquet", 1)
    first = loads.load_london_journeys(*args)
    _arrive(spark, small, "london_journeys", src, 3, [2])
    loads.load_london_journeys(*args)
    final = loads.load_london_journeys(*args)          # nothing new: adds nothing
    expected = clean_london_journeys(read_table(spark, small, "london_journeys"), keep_time=True)
    assert first.count() < expected.count()
    assert _rows(final) == _rows(expected)


def test_washington_ids_stay_distinct_across_restarts(spark, small, folders):
    src = folders["source"]
    _arrive(spark, small, "washington_trips", src, 4, [0, 1])
    args = (spark, src, folders["target"], folders["checkpoint"], "*.parquet", 1)
    loads.load_washington_trips(*args)
    _arrive(spark, small, "washington_trips", src, 4, [2, 3])
    final = loads.load_washington_trips(*args)
    raw = read_table(spark, small, "washington_trips")
    assert final.count() == raw.count()
    assert final.select("TripID").distinct().count() == raw.count()
    assert final.where(F.col("TripID").isNull()).count() == 0
    assert _rows(final.drop("TripID")) == _rows(raw)


def test_stream_dedup_keeps_each_distinct_row_once(spark, small, folders):
    src = folders["source"]
    _arrive(spark, small, "london_journeys", src, 2, [0])
    # the same rows arriving again in a later file, as a repeated export
    _place(read_table(spark, small, "london_journeys"), f"{src}/london_journeys-again.parquet")
    args = (spark, src, folders["target"], folders["checkpoint"], "*.parquet", 1)
    loads.dedup_journey_stream(*args)
    _arrive(spark, small, "london_journeys", src, 2, [1])
    final = loads.dedup_journey_stream(*args)
    raw = read_table(spark, small, "london_journeys")
    assert _rows(final) == Counter(set(_rows(raw)))


def test_hourly_starts_equal_batch_counts(spark, small, folders):
    src = folders["source"]
    _arrive(spark, small, "london_journeys", src, 3, [0, 1, 2])
    args = (spark, src, folders["target"], folders["checkpoint"], "*.parquet", 1)
    got = aggregates.hourly_station_starts(*args)
    j = clean_london_journeys(read_table(spark, small, "london_journeys"), keep_time=True)
    batch = (j.where(F.col("StartDate").isNotNull())
             .groupBy(F.col("StartStationId").alias("station_id"),
                      F.window("StartDate", "1 hour").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("n_starts")))
    assert _rows(got) == _rows(batch.select("station_id", "window_start", "n_starts"))


def test_net_flow_equals_batch_counts(spark, small, folders):
    src = folders["source"]
    _arrive(spark, small, "washington_trips", src, 2, [0, 1])
    args = (spark, src, folders["target"], folders["checkpoint"], "*.parquet", 1)
    got = aggregates.station_net_flow(*args)
    raw = read_table(spark, small, "washington_trips")
    dep = raw.groupBy(F.col("start_station_number").alias("s"),
                      F.window("start_date", "1 hour").start.alias("w")).count()
    arr = (raw.where(F.col("end_station_number").isNotNull())
           .groupBy(F.col("end_station_number").alias("s"), F.window("end_date", "1 hour").start.alias("w"))
           .count())
    want = Counter()
    for r in dep.collect():
        want[(r.s, r.w)] += 0
        want[(r.s, r.w, "d")] += r["count"]
    for r in arr.collect():
        want[(r.s, r.w, "a")] += r["count"]
    for r in got.collect():
        assert r.departures == want[(r.station_id, r.window_start, "d")]
        assert r.arrivals == want[(r.station_id, r.window_start, "a")]
        assert r.net == r.arrivals - r.departures
    keys = {(k[0], k[1]) for k in want if len(k) == 3 and want[k] > 0}
    assert keys == {(r.station_id, r.window_start) for r in got.collect()}


def _journeys(spark, rows):
    # journey rows made up for the test: (rental_id, start station, start text)
    from cyclekit.sources.schemas import RAW_SCHEMAS
    full = [(rid, 600, 1, None, None, None, start, station, "Dock") for rid, station, start in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["london_journeys"])


def test_watermark_emits_closed_hours_once_and_drops_late_rows(spark, folders):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        src = folders["source"]
        os.makedirs(src, exist_ok=True)
        args = (spark, src, folders["target"], folders["checkpoint"], "2 hours", "*.parquet", 1)
        _place(_journeys(spark, [(1, 7, "01/03/2017 08:10"), (2, 7, "01/03/2017 08:50"),
                                 (3, 9, "01/03/2017 09:05")]), f"{src}/a.parquet")
        _place(_journeys(spark, [(4, 7, "01/03/2017 13:00")]), f"{src}/b.parquet")
        first = aggregates.windowed_starts_with_watermark(*args)
        # a row for 08:00 arriving after the watermark passed 11:00: too late, dropped
        _place(_journeys(spark, [(5, 7, "01/03/2017 08:20"), (6, 9, "01/03/2017 20:00")]), f"{src}/c.parquet")
        final = aggregates.windowed_starts_with_watermark(*args)
        rows = Counter((r.station_id, r.window_start.hour, r.n_starts) for r in final.collect())
        assert rows[(7, 8, 2)] == 1 and rows[(9, 9, 1)] == 1
        assert all(k[:2] != (7, 8) or k[2] == 2 for k in rows)
        assert Counter((r.station_id, r.window_start.hour) for r in final.collect())[(7, 8)] == 1
        assert first.count() <= final.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_watermark_backfill_counts_files_in_any_order(spark, folders, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    table = f"{folders['source']}/london_journeys.parquet"
    os.makedirs(table)
    for i, start in enumerate(("01/03/2017 08:10", "05/01/2017 08:10", "05/01/2017 08:50")):
        _place(_journeys(spark, [(i, 7, start)]), f"{table}/part-{i}.parquet")
        os.utime(f"{table}/part-{i}.parquet", (1_500_000_000 + i, 1_500_000_000 + i))
    got = jobs.streaming_windowed_starts_with_watermark(spark, folders["source"]).collect()
    assert [(r.window_start.month, r.window_start.day, r.n_starts) for r in got] == [(1, 5, 2)]
