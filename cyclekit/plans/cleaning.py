"""Cleaning pipelines for the seven bike-hire datasets.

Each ``clean_*`` function takes a raw DataFrame (raw column names, declared
types) and returns the cleaned DataFrame lazily; the ``*_clean`` jobs read the
raw table, clean it and write the result as a table under the shared folder.
All steps are column expressions in one projection, so the whole cleaning of
a table is a single scan-and-project stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import (
    duckdb_day_first_date,
    duckdb_day_first_timestamp,
    parse_day_first_date,
    parse_day_first_timestamp,
    truncate_to_date,
)
from cyclekit.functions.text import (
    REMOVED_STATUS,
    WASHINGTON_HOLIDAY_RULES,
    nullify_sentinels,
    override_when,
    replace_rules,
)
from cyclekit.operators.reshape import add_surrogate_id, drop_incomplete, rename_positional
from cyclekit.sources.schemas import (
    LONDON_JOURNEY_COLUMNS,
    LONDON_STATION_COLUMNS,
    WASHINGTON_TERMINAL_COLUMNS,
    WASHINGTON_TRIP_COLUMNS,
)
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table

# Value that means "not removed" in the station exports' removal date.
NOT_REMOVED = "-"


# ---------------------------------------------------------------- London stations
def mark_station_status(renamed: DataFrame) -> DataFrame:
    """Station rules that run before date parsing.

    VillageLocality: the text ``NULL`` (exactly) becomes null.
    CurrentStatus: set to the removed status wherever the raw RemovalDate is
    present and not ``-``; any such text counts, even one that is not a date.
    """
    return renamed.withColumns({
        "VillageLocality": nullify_sentinels("VillageLocality", ("NULL",)),
        "CurrentStatus": override_when(
            "CurrentStatus", F.col("RemovalDate") != F.lit(NOT_REMOVED), F.lit(REMOVED_STATUS)
        ),
    })


def clean_london_stations(raw: DataFrame) -> DataFrame:
    """Rename, apply the status rules, then parse the installation and removal dates."""
    marked = mark_station_status(rename_positional(raw, LONDON_STATION_COLUMNS))
    return marked.withColumns({
        "InstallationDate": parse_day_first_date("InstallationDate"),
        "RemovalDate": parse_day_first_date("RemovalDate"),
    })


def london_stations_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the London station list and write it; returns the written table."""
    cleaned = clean_london_stations(read_table(spark, base_dir, "london_stations"))
    return write_new_table(spark, cleaned, "london_stations_clean")


# ---------------------------------------------------------- Washington terminals
def clean_washington_terminals(raw: DataFrame) -> DataFrame:
    """Rename by position; values stay as they are (NaN and the text 'NaN' included)."""
    return rename_positional(raw, WASHINGTON_TERMINAL_COLUMNS)


def washington_terminals_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the terminal list under the standard column names, values unchanged."""
    cleaned = clean_washington_terminals(read_table(spark, base_dir, "washington_terminals"))
    return write_new_table(spark, cleaned, "washington_terminals_clean")


# ---------------------------------------------------------------------- calendar
def clean_calendar_days(raw: DataFrame) -> DataFrame:
    """Parse the day-first Date, then drop every row with any missing value.

    Dropping runs after parsing, so days whose date does not parse go too.
    Repeated days stay.
    """
    return drop_incomplete(raw.withColumn("Date", parse_day_first_date("Date")))


def calendar_days_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the calendar dates, drop incomplete days and write the cleaned calendar."""
    cleaned = clean_calendar_days(read_table(spark, base_dir, "calendar_days"))
    return write_new_table(spark, cleaned, "calendar_days_clean")


# ---------------------------------------------------------------------- holidays
def clean_london_holidays(raw: DataFrame) -> DataFrame:
    """Parse the day-first Date; rows that fail keep a null date. Labels are untouched."""
    return raw.withColumn("Date", parse_day_first_date("Date"))


def london_holidays_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the London holiday dates and write the holiday table."""
    cleaned = clean_london_holidays(read_table(spark, base_dir, "london_holidays"))
    return write_new_table(spark, cleaned, "london_holidays_clean")


def merge_holiday_labels(col="Festivity"):
    """The Washington holiday name after the ordered merge rules, applied once."""
    return replace_rules(col, WASHINGTON_HOLIDAY_RULES)


def clean_washington_holidays(raw: DataFrame) -> DataFrame:
    """Parse the day-first Date and merge spelling variants of the holiday name."""
    return raw.withColumns({
        "Date": parse_day_first_date("Date"),
        "Festivity": merge_holiday_labels("Festivity"),
    })


def washington_holidays_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the Washington holiday dates, merge name variants and write the table."""
    cleaned = clean_washington_holidays(read_table(spark, base_dir, "washington_holidays"))
    return write_new_table(spark, cleaned, "washington_holidays_clean")


# -------------------------------------------------------------- Washington trips
def rename_washington_trips(raw: DataFrame) -> DataFrame:
    return rename_positional(raw, WASHINGTON_TRIP_COLUMNS)


def clean_washington_trips(raw: DataFrame) -> DataFrame:
    """Rename by position and append a unique 64-bit ``TripID`` to every row."""
    return add_surrogate_id(rename_washington_trips(raw), "TripID")


def washington_trips_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the trips with their ids; the ids are fixed from then on."""
    cleaned = clean_washington_trips(read_table(spark, base_dir, "washington_trips"))
    return write_new_table(spark, cleaned, "washington_trips_clean")


# --------------------------------------------------------------- London journeys
def rename_london_journeys(raw: DataFrame) -> DataFrame:
    return rename_positional(raw, LONDON_JOURNEY_COLUMNS)


def clean_london_journeys(raw: DataFrame, keep_time: bool = False) -> DataFrame:
    """Rename by position and parse the day-first start and end times.

    The times are read on the wall clock (``timestamp_ntz``); unparseable
    text becomes null.  By default only the calendar date is kept; with
    ``keep_time`` the full time of day stays.
    """
    renamed = rename_london_journeys(raw)
    start = parse_day_first_timestamp("StartDate")
    end = parse_day_first_timestamp("EndDate")
    if not keep_time:
        start, end = truncate_to_date(start), truncate_to_date(end)
    return renamed.withColumns({"StartDate": start, "EndDate": end})


def london_journeys_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the London journeys, keeping the calendar dates of start and end, and write them."""
    cleaned = clean_london_journeys(read_table(spark, base_dir, "london_journeys"))
    return write_new_table(spark, cleaned, "london_journeys_clean")


def london_journeys_clean_with_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the London journeys keeping start and end times of day, and write them."""
    cleaned = clean_london_journeys(read_table(spark, base_dir, "london_journeys"), keep_time=True)
    return write_new_table(spark, cleaned, "london_journeys_clean_with_time")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
MERGED_FESTIVITY_SQL = "Festivity"
for _pattern, _replacement in WASHINGTON_HOLIDAY_RULES:
    _p, _r = _pattern.replace("'", "''"), _replacement.replace("'", "''")
    MERGED_FESTIVITY_SQL = f"regexp_replace({MERGED_FESTIVITY_SQL}, '{_p}', '{_r}', 'g')"

LONDON_STATIONS_CLEAN_SQL = f"""
SELECT station_id AS DockingStationID, station_name AS DockingStationName, street_name AS StreetName,
       CASE WHEN village_locality = 'NULL' THEN NULL ELSE village_locality END AS VillageLocality,
       latitude AS Latitude, longitude AS Longitude, docking_points AS NumberDockingPoints,
       {duckdb_day_first_date('installation_date')} AS InstallationDate,
       {duckdb_day_first_date('removal_date')} AS RemovalDate,
       CASE WHEN removal_date <> '-' THEN '{REMOVED_STATUS}' ELSE current_status END AS CurrentStatus
FROM london_stations"""

WASHINGTON_TERMINALS_CLEAN_SQL = """
SELECT address AS Address, terminal_number AS TerminalNumber, latitude AS Latitude,
       longitude AS Longitude, docking_points AS NumberDockingPoints
FROM washington_terminals"""

CALENDAR_DAYS_CLEAN_SQL = f"""
SELECT * FROM (SELECT {duckdb_day_first_date('Date')} AS Date, DayOfWeek, WeekOfYear, Month, Season
               FROM calendar_days)
WHERE Date IS NOT NULL AND DayOfWeek IS NOT NULL AND WeekOfYear IS NOT NULL
  AND Month IS NOT NULL AND Season IS NOT NULL"""

LONDON_HOLIDAYS_CLEAN_SQL = f"""
SELECT {duckdb_day_first_date('Date')} AS Date, Festivity FROM london_holidays"""

WASHINGTON_HOLIDAYS_CLEAN_SQL = f"""
SELECT {duckdb_day_first_date('Date')} AS Date, {MERGED_FESTIVITY_SQL} AS Festivity
FROM washington_holidays"""


def _journeys_sql(time_type: str) -> str:
    return f"""
SELECT rental_id AS RentalId, duration AS Duration, bike_id AS BikeId,
       CAST({duckdb_day_first_timestamp('end_date')} AS {time_type}) AS EndDate,
       end_station_id AS EndStationId, end_station_name AS EndStationName,
       CAST({duckdb_day_first_timestamp('start_date')} AS {time_type}) AS StartDate,
       start_station_id AS StartStationId, start_station_name AS StartStationName
FROM london_journeys"""


LONDON_JOURNEYS_CLEAN_SQL = _journeys_sql("DATE")
LONDON_JOURNEYS_CLEAN_WITH_TIME_SQL = _journeys_sql("TIMESTAMP")
