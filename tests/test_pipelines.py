"""Pipeline-level rules: declared schemas are enforced and renaming checks the column count."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cyclekit.plans import cleaning
from cyclekit.sources.tables import read_table


def test_cleaning_rejects_a_wrong_column_count(spark, small):
    raw = read_table(spark, small, "london_stations")
    with pytest.raises(ValueError):
        cleaning.clean_london_stations(raw.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError):
        cleaning.clean_london_journeys(read_table(spark, small, "london_journeys").drop("bike_id"))
    with pytest.raises(ValueError):
        cleaning.clean_washington_trips(read_table(spark, small, "washington_trips").drop("member_type"))


def test_declared_schema_rejects_other_types(spark, small):
    folder = tempfile.mkdtemp(prefix="cyclekit-types-")
    stations = spark.read.parquet(f"{small}/london_stations.parquet")
    # station ids written as text: the declared int type must not silently accept them
    stations.withColumn("station_id", F.col("station_id").cast("string")).write.parquet(
        f"{folder}/london_stations.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "london_stations").collect()


def test_status_uses_the_raw_removal_text(spark):
    # station rows made up for the test
    from cyclekit.sources.schemas import RAW_SCHEMAS
    rows = [(1, "A", None, None, 51.5, -0.1, 10, "01/02/2011", "-", "Installed:Available"),
            (2, "B", None, None, 51.5, -0.1, 10, "01/02/2011", "unknown", "Installed:Available"),
            (3, "C", None, None, 51.5, -0.1, 10, "01/02/2011", None, "Planned"),
            (4, "D", None, None, 51.5, -0.1, 10, "01/02/2011", "3/4/2018", "Installed:Available")]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["london_stations"])
    out = {r.DockingStationID: r for r in cleaning.clean_london_stations(raw).collect()}
    assert out[1].CurrentStatus == "Installed:Available" and out[1].RemovalDate is None
    assert out[2].CurrentStatus == "Installed:Anavailable" and out[2].RemovalDate is None
    assert out[3].CurrentStatus == "Planned"
    assert out[4].CurrentStatus == "Installed:Anavailable" and str(out[4].RemovalDate) == "2018-04-03"
