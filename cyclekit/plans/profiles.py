"""Profile reports of the raw and cleaned tables.

These are the checks a data team runs before and after cleaning: row
counts, missing values, summary statistics, value ranges, distinct counts,
frequency tables and the most popular stations.  Each report is one small
DataFrame computed in a single pass over its input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import duckdb_day_first_date as _d
from cyclekit.functions.text import REMOVED_STATUS
from cyclekit.functions.dates import duckdb_day_first_timestamp as _ts
from cyclekit.operators.profile import duckdb_describe as _describe
from cyclekit.operators.profile import (
    describe_columns,
    distinct_counts,
    key_profile,
    missing_counts,
    missing_counts_long,
    null_counts,
    preview,
    row_count,
    schema_report,
    top_values,
    value_counts,
    value_range,
)
from cyclekit.plans.cleaning import (
    MERGED_FESTIVITY_SQL,
    clean_calendar_days,
    clean_london_holidays,
    clean_london_journeys,
    clean_london_stations,
    clean_washington_holidays,
    clean_washington_terminals,
    clean_washington_trips,
    mark_station_status,
    merge_holiday_labels,
    rename_london_journeys,
    rename_washington_trips,
)
from cyclekit.operators.reshape import rename_positional
from cyclekit.sources.schemas import LONDON_STATION_COLUMNS, RAW_TABLES
from cyclekit.sources.tables import read_table, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------------ row counts
def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every raw table (table_name, n_rows); parquet answers from its footers."""
    return _union([row_count(read_table(spark, base_dir, t), label=t) for t in RAW_TABLES])


# -------------------------------------------------------------- missing values
def null_counts_london_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the cleaned journeys; unparseable dates count as null."""
    return null_counts(clean_london_journeys(read_table(spark, base_dir, "london_journeys")))


def null_counts_washington_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the cleaned trips, TripID included."""
    return null_counts(clean_washington_trips(read_table(spark, base_dir, "washington_trips")))


def null_or_nan_counts_terminals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per terminal column: null, NaN, or NaN written as text."""
    terminals = clean_washington_terminals(read_table(spark, base_dir, "washington_terminals"))
    return missing_counts(terminals, nan_text=True)


def missing_counts_calendar_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per calendar column before ('raw') and after ('clean') cleaning."""
    raw = read_table(spark, base_dir, "calendar_days")
    return _union([
        missing_counts_long(raw, nan_text=True, stage="raw"),
        missing_counts_long(clean_calendar_days(raw), nan_text=False, stage="clean"),
    ])


# ----------------------------------------------------------- summary statistics
def describe_london_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per station column after the status rules, before date parsing."""
    raw = read_table(spark, base_dir, "london_stations")
    return describe_columns(mark_station_status(rename_positional(raw, LONDON_STATION_COLUMNS)))


def describe_washington_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the trips' numeric and text columns; time columns are skipped."""
    return describe_columns(rename_washington_trips(read_table(spark, base_dir, "washington_trips")))


def describe_london_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every renamed journey column, dates still as text."""
    return describe_columns(rename_london_journeys(read_table(spark, base_dir, "london_journeys")))


# ------------------------------------------------------------ ranges and spans
def date_coverage_london_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and range of the parsed installation and removal dates."""
    stations = clean_london_stations(read_table(spark, base_dir, "london_stations"))
    return value_range(stations, ["InstallationDate", "RemovalDate"])


def date_coverage_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, parsed dates and their range, for each city's holiday list."""
    def one(city: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(city).alias("city"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("Date").alias("n"),
            F.min("Date").alias("min_value"),
            F.max("Date").alias("max_value"),
        )
    return _union([
        one("london", clean_london_holidays(read_table(spark, base_dir, "london_holidays"))),
        one("washington",
            clean_washington_holidays(read_table(spark, base_dir, "washington_holidays"))),
    ])


def text_range_calendar_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and binary text-order range of the raw calendar date strings."""
    return value_range(read_table(spark, base_dir, "calendar_days"), ["Date"])


def time_span_washington_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest trip start and end times."""
    trips = rename_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return value_range(trips, ["StartDate", "EndDate"], with_count=False)


def time_span_london_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest parsed journey start and end dates."""
    journeys = clean_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return value_range(journeys, ["StartDate", "EndDate"], with_count=False)


# ------------------------------------------------------------ distinct values
def distinct_counts_london_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct bikes, station ids and station names in the journeys."""
    journeys = rename_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return distinct_counts(journeys, ["BikeId", "EndStationId", "EndStationName",
                                      "StartStationId", "StartStationName"])


def distinct_counts_washington_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct start and end station numbers and names in the trips."""
    trips = rename_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return distinct_counts(trips, ["StartStationNumber", "StartStation",
                                   "EndStationNumber", "EndStation"])


def key_profile_terminals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the terminal number is a key: rows, distinct numbers, range, distinct addresses."""
    terminals = read_table(spark, base_dir, "washington_terminals")
    return key_profile(terminals, "terminal_number",
                       extra=[F.count_distinct("address").alias("n_distinct_address")])


# ------------------------------------------------------------ frequency tables
def member_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Washington trips per member type (null its own group)."""
    trips = rename_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return value_counts(trips, "Membertype")


def station_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """London stations per status after marking removed stations."""
    stations = clean_london_stations(read_table(spark, base_dir, "london_stations"))
    return value_counts(stations, "CurrentStatus")


def day_of_week_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per weekday name, in the raw calendar and after cleaning."""
    raw = read_table(spark, base_dir, "calendar_days")
    return _union([
        value_counts(raw, "DayOfWeek").select(F.lit("raw").alias("stage"), "DayOfWeek", "n"),
        value_counts(clean_calendar_days(raw), "DayOfWeek")
        .select(F.lit("clean").alias("stage"), "DayOfWeek", "n"),
    ])


def festivity_counts_london(spark: SparkSession, base_dir: str) -> DataFrame:
    """London holiday rows per holiday name, after date parsing."""
    return value_counts(clean_london_holidays(read_table(spark, base_dir, "london_holidays")),
                        "Festivity")


def festivity_counts_washington(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday name counts before ('raw') and after ('merged') the merge rules, in one pass."""
    raw = read_table(spark, base_dir, "washington_holidays")
    both = raw.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("Festivity").alias("Festivity")),
        F.struct(F.lit("merged").alias("stage"), merge_holiday_labels("Festivity").alias("Festivity")),
    )).alias("s")).select("s.*")
    return both.groupBy("stage", "Festivity").agg(F.count(F.lit(1)).alias("n"))


def holiday_label_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw Washington holiday label, its merged label and the rows it covers."""
    raw = read_table(spark, base_dir, "washington_holidays").where(F.col("Festivity").isNotNull())
    counts = raw.groupBy(F.col("Festivity").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    merged = merge_holiday_labels("raw")
    return counts.select("raw", merged.alias("merged"), "n", (merged != F.col("raw")).alias("changed"))


# ------------------------------------------------------------ popular stations
def top_start_stations_london(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k London start station names with the most journeys, ranked 1..k."""
    journeys = rename_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return top_values(journeys, "StartStationName", k)


def top_end_stations_london(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k London end station names with the most journeys (null included), ranked 1..k."""
    journeys = rename_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return top_values(journeys, "EndStationName", k)


def top_start_stations_washington(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k Washington start stations with the most trips, ranked 1..k."""
    trips = rename_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return top_values(trips, "StartStation", k)


def top_end_stations_washington(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k Washington end stations with the most trips (null included), ranked 1..k."""
    trips = rename_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return top_values(trips, "EndStation", k)


# ------------------------------------------------------------ schemas, preview
def schema_report_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column positions, names and types of the cleaned London station table."""
    stations = clean_london_stations(spark.read.parquet(table_path(base_dir, "london_stations")))
    return schema_report(spark, stations)


def schema_report_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column positions, names and types of the journeys after renaming and after cleaning."""
    raw = spark.read.parquet(table_path(base_dir, "london_journeys"))
    return _union([
        schema_report(spark, rename_london_journeys(raw), stage="renamed"),
        schema_report(spark, clean_london_journeys(raw), stage="clean"),
    ])


def preview_london_journeys(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The cleaned journeys with the smallest rental ids (a bounded top-n)."""
    journeys = clean_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return preview(journeys, n, order_by=["RentalId"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.

ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES)

NULL_COUNTS_LONDON_JOURNEYS_SQL = f"""
SELECT count(*) FILTER (WHERE rental_id IS NULL) AS RentalId,
       count(*) FILTER (WHERE duration IS NULL) AS Duration,
       count(*) FILTER (WHERE bike_id IS NULL) AS BikeId,
       count(*) FILTER (WHERE {_ts('end_date')} IS NULL) AS EndDate,
       count(*) FILTER (WHERE end_station_id IS NULL) AS EndStationId,
       count(*) FILTER (WHERE end_station_name IS NULL) AS EndStationName,
       count(*) FILTER (WHERE {_ts('start_date')} IS NULL) AS StartDate,
       count(*) FILTER (WHERE start_station_id IS NULL) AS StartStationId,
       count(*) FILTER (WHERE start_station_name IS NULL) AS StartStationName
FROM london_journeys"""

NULL_COUNTS_WASHINGTON_TRIPS_SQL = """
SELECT count(*) FILTER (WHERE duration IS NULL) AS Duration,
       count(*) FILTER (WHERE start_date IS NULL) AS StartDate,
       count(*) FILTER (WHERE end_date IS NULL) AS EndDate,
       count(*) FILTER (WHERE start_station_number IS NULL) AS StartStationNumber,
       count(*) FILTER (WHERE start_station IS NULL) AS StartStation,
       count(*) FILTER (WHERE end_station_number IS NULL) AS EndStationNumber,
       count(*) FILTER (WHERE end_station IS NULL) AS EndStation,
       count(*) FILTER (WHERE bike_number IS NULL) AS BikeNumber,
       count(*) FILTER (WHERE member_type IS NULL) AS Membertype,
       count(*) FILTER (WHERE false) AS TripID
FROM washington_trips"""

NULL_OR_NAN_COUNTS_TERMINALS_SQL = """
SELECT count(*) FILTER (WHERE address IS NULL OR lower(trim(address)) = 'nan') AS Address,
       count(*) FILTER (WHERE terminal_number IS NULL) AS TerminalNumber,
       count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) AS Latitude,
       count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) AS Longitude,
       count(*) FILTER (WHERE docking_points IS NULL) AS NumberDockingPoints
FROM washington_terminals"""

_CLEAN_CALENDAR = f"""
(SELECT * FROM (SELECT {_d('Date')} AS Date, DayOfWeek, WeekOfYear, Month, Season FROM calendar_days)
 WHERE Date IS NOT NULL AND DayOfWeek IS NOT NULL AND WeekOfYear IS NOT NULL
   AND Month IS NOT NULL AND Season IS NOT NULL)"""

MISSING_COUNTS_CALENDAR_STAGES_SQL = f"""
SELECT 'raw' AS stage, 'Date' AS column_name,
       count(*) FILTER (WHERE Date IS NULL OR lower(trim(Date)) = 'nan') AS n_missing,
       count(*) AS n_rows FROM calendar_days
UNION ALL SELECT 'raw', 'DayOfWeek', count(*) FILTER (WHERE DayOfWeek IS NULL OR lower(trim(DayOfWeek)) = 'nan'), count(*) FROM calendar_days
UNION ALL SELECT 'raw', 'WeekOfYear', count(*) FILTER (WHERE WeekOfYear IS NULL), count(*) FROM calendar_days
UNION ALL SELECT 'raw', 'Month', count(*) FILTER (WHERE Month IS NULL), count(*) FROM calendar_days
UNION ALL SELECT 'raw', 'Season', count(*) FILTER (WHERE Season IS NULL OR lower(trim(Season)) = 'nan'), count(*) FROM calendar_days
UNION ALL SELECT 'clean', 'Date', count(*) FILTER (WHERE Date IS NULL), count(*) FROM {_CLEAN_CALENDAR}
UNION ALL SELECT 'clean', 'DayOfWeek', count(*) FILTER (WHERE DayOfWeek IS NULL), count(*) FROM {_CLEAN_CALENDAR}
UNION ALL SELECT 'clean', 'WeekOfYear', count(*) FILTER (WHERE WeekOfYear IS NULL), count(*) FROM {_CLEAN_CALENDAR}
UNION ALL SELECT 'clean', 'Month', count(*) FILTER (WHERE Month IS NULL), count(*) FROM {_CLEAN_CALENDAR}
UNION ALL SELECT 'clean', 'Season', count(*) FILTER (WHERE Season IS NULL), count(*) FROM {_CLEAN_CALENDAR}"""

_MARKED_STATIONS = f"""
(SELECT station_id AS DockingStationID, station_name AS DockingStationName, street_name AS StreetName,
        CASE WHEN village_locality = 'NULL' THEN NULL ELSE village_locality END AS VillageLocality,
        latitude AS Latitude, longitude AS Longitude, docking_points AS NumberDockingPoints,
        installation_date AS InstallationDate, removal_date AS RemovalDate,
        CASE WHEN removal_date <> '-' THEN '{REMOVED_STATUS}' ELSE current_status END AS CurrentStatus
 FROM london_stations)"""

_CLEAN_STATIONS = f"""
(SELECT DockingStationID, DockingStationName, StreetName, VillageLocality, Latitude, Longitude,
        NumberDockingPoints, {_d('InstallationDate')} AS InstallationDate,
        {_d('RemovalDate')} AS RemovalDate, CurrentStatus FROM {_MARKED_STATIONS})"""

DESCRIBE_LONDON_STATIONS_SQL = _describe(
    _MARKED_STATIONS,
    numeric=["DockingStationID", "Latitude", "Longitude", "NumberDockingPoints"],
    text=["DockingStationName", "StreetName", "VillageLocality", "InstallationDate",
          "RemovalDate", "CurrentStatus"],
    order=LONDON_STATION_COLUMNS)

_RENAMED_TRIPS = """
(SELECT duration AS Duration, start_date AS StartDate, end_date AS EndDate,
        start_station_number AS StartStationNumber, start_station AS StartStation,
        end_station_number AS EndStationNumber, end_station AS EndStation,
        bike_number AS BikeNumber, member_type AS Membertype FROM washington_trips)"""

DESCRIBE_WASHINGTON_TRIPS_SQL = _describe(
    _RENAMED_TRIPS, numeric=["Duration", "StartStationNumber", "EndStationNumber"],
    text=["StartStation", "EndStation", "BikeNumber", "Membertype"],
    order=["Duration", "StartDate", "EndDate", "StartStationNumber", "StartStation",
           "EndStationNumber", "EndStation", "BikeNumber", "Membertype"])

_RENAMED_JOURNEYS = """
(SELECT rental_id AS RentalId, duration AS Duration, bike_id AS BikeId, end_date AS EndDate,
        end_station_id AS EndStationId, end_station_name AS EndStationName,
        start_date AS StartDate, start_station_id AS StartStationId,
        start_station_name AS StartStationName FROM london_journeys)"""

DESCRIBE_LONDON_JOURNEYS_SQL = _describe(
    _RENAMED_JOURNEYS, numeric=["RentalId", "Duration", "BikeId", "EndStationId", "StartStationId"],
    text=["EndDate", "EndStationName", "StartDate", "StartStationName"],
    order=["RentalId", "Duration", "BikeId", "EndDate", "EndStationId", "EndStationName",
           "StartDate", "StartStationId", "StartStationName"])

DATE_COVERAGE_LONDON_STATIONS_SQL = f"""
SELECT 'InstallationDate' AS column_name, count(InstallationDate) AS n,
       min(InstallationDate) AS min_value, max(InstallationDate) AS max_value FROM {_CLEAN_STATIONS}
UNION ALL SELECT 'RemovalDate', count(RemovalDate), min(RemovalDate), max(RemovalDate) FROM {_CLEAN_STATIONS}"""

DATE_COVERAGE_HOLIDAYS_SQL = f"""
SELECT 'london' AS city, count(*) AS n_rows, count(d) AS n, min(d) AS min_value, max(d) AS max_value
FROM (SELECT {_d('Date')} AS d FROM london_holidays)
UNION ALL
SELECT 'washington', count(*), count(d), min(d), max(d)
FROM (SELECT {_d('Date')} AS d FROM washington_holidays)"""

TEXT_RANGE_CALENDAR_DATES_SQL = """
SELECT 'Date' AS column_name, count(Date) AS n, min(Date) AS min_value, max(Date) AS max_value
FROM calendar_days"""

TIME_SPAN_WASHINGTON_TRIPS_SQL = """
SELECT 'StartDate' AS column_name, min(start_date) AS min_value, max(start_date) AS max_value
FROM washington_trips
UNION ALL SELECT 'EndDate', min(end_date), max(end_date) FROM washington_trips"""

TIME_SPAN_LONDON_JOURNEYS_SQL = f"""
SELECT 'StartDate' AS column_name, min(s) AS min_value, max(s) AS max_value
FROM (SELECT CAST({_ts('start_date')} AS DATE) AS s FROM london_journeys)
UNION ALL
SELECT 'EndDate', min(e), max(e) FROM (SELECT CAST({_ts('end_date')} AS DATE) AS e FROM london_journeys)"""

DISTINCT_COUNTS_LONDON_JOURNEYS_SQL = """
SELECT 'BikeId' AS column_name, count(DISTINCT bike_id) AS n_distinct FROM london_journeys
UNION ALL SELECT 'EndStationId', count(DISTINCT end_station_id) FROM london_journeys
UNION ALL SELECT 'EndStationName', count(DISTINCT end_station_name) FROM london_journeys
UNION ALL SELECT 'StartStationId', count(DISTINCT start_station_id) FROM london_journeys
UNION ALL SELECT 'StartStationName', count(DISTINCT start_station_name) FROM london_journeys"""

DISTINCT_COUNTS_WASHINGTON_TRIPS_SQL = """
SELECT 'StartStationNumber' AS column_name, count(DISTINCT start_station_number) AS n_distinct
FROM washington_trips
UNION ALL SELECT 'StartStation', count(DISTINCT start_station) FROM washington_trips
UNION ALL SELECT 'EndStationNumber', count(DISTINCT end_station_number) FROM washington_trips
UNION ALL SELECT 'EndStation', count(DISTINCT end_station) FROM washington_trips"""

KEY_PROFILE_TERMINALS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT terminal_number) AS n_distinct,
       min(terminal_number) AS min_value, max(terminal_number) AS max_value,
       count(DISTINCT address) AS n_distinct_address
FROM washington_terminals"""

MEMBER_TYPE_COUNTS_SQL = """
SELECT member_type AS Membertype, count(*) AS n FROM washington_trips GROUP BY 1"""

STATION_STATUS_COUNTS_SQL = f"""
SELECT CurrentStatus, count(*) AS n FROM {_MARKED_STATIONS} GROUP BY 1"""

DAY_OF_WEEK_COUNTS_SQL = f"""
SELECT 'raw' AS stage, DayOfWeek, count(*) AS n FROM calendar_days GROUP BY 2
UNION ALL SELECT 'clean', DayOfWeek, count(*) FROM {_CLEAN_CALENDAR} GROUP BY 2"""

FESTIVITY_COUNTS_LONDON_SQL = """
SELECT Festivity, count(*) AS n FROM london_holidays GROUP BY 1"""

_MERGED = MERGED_FESTIVITY_SQL

FESTIVITY_COUNTS_WASHINGTON_SQL = f"""
SELECT 'raw' AS stage, Festivity, count(*) AS n FROM washington_holidays GROUP BY 2
UNION ALL SELECT 'merged', {_MERGED}, count(*) FROM washington_holidays GROUP BY 2"""

HOLIDAY_LABEL_MAPPING_SQL = f"""
SELECT Festivity AS raw, {_MERGED} AS merged, count(*) AS n, {_MERGED} <> Festivity AS changed
FROM washington_holidays WHERE Festivity IS NOT NULL GROUP BY Festivity"""


def _top_sql(table: str, col: str, alias: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {alias} ASC NULLS LAST) AS INTEGER) AS rank, {alias}, n
FROM (SELECT {col} AS {alias}, count(*) AS n FROM {table} GROUP BY 1)
ORDER BY n DESC, {alias} ASC NULLS LAST LIMIT 20"""


TOP_START_STATIONS_LONDON_SQL = _top_sql("london_journeys", "start_station_name", "StartStationName")
TOP_END_STATIONS_LONDON_SQL = _top_sql("london_journeys", "end_station_name", "EndStationName")
TOP_START_STATIONS_WASHINGTON_SQL = _top_sql("washington_trips", "start_station", "StartStation")
TOP_END_STATIONS_WASHINGTON_SQL = _top_sql("washington_trips", "end_station", "EndStation")

SCHEMA_REPORT_STATIONS_SQL = """
SELECT * FROM (VALUES (1, 'DockingStationID', 'int'), (2, 'DockingStationName', 'string'),
  (3, 'StreetName', 'string'), (4, 'VillageLocality', 'string'), (5, 'Latitude', 'double'),
  (6, 'Longitude', 'double'), (7, 'NumberDockingPoints', 'int'), (8, 'InstallationDate', 'date'),
  (9, 'RemovalDate', 'date'), (10, 'CurrentStatus', 'string'))
  AS t(position, column_name, data_type)"""

_JOURNEY_TYPES = [("RentalId", "bigint"), ("Duration", "int"), ("BikeId", "int"),
                  ("EndDate", "string"), ("EndStationId", "int"), ("EndStationName", "string"),
                  ("StartDate", "string"), ("StartStationId", "int"), ("StartStationName", "string")]

SCHEMA_REPORT_JOURNEYS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{stage}', {i + 1}, '{name}', "
    f"'{'date' if stage == 'clean' and name in ('EndDate', 'StartDate') else dtype}')"
    for stage in ("renamed", "clean") for i, (name, dtype) in enumerate(_JOURNEY_TYPES)
) + ") AS t(stage, position, column_name, data_type)"
