"""Declared raw schemas and the standard column names.

Raw tables are read with these schemas, never by inference: inference costs
an extra pass over the data and can change types from one export to the
next.  The cleaning jobs then rename columns by position to the standard
names below.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "london_stations": _schema(
        ("station_id", I), ("station_name", S), ("street_name", S), ("village_locality", S),
        ("latitude", D), ("longitude", D), ("docking_points", I), ("installation_date", S),
        ("removal_date", S), ("current_status", S),
    ),
    "washington_terminals": _schema(
        ("address", S), ("terminal_number", I), ("latitude", D), ("longitude", D),
        ("docking_points", I),
    ),
    "calendar_days": _schema(
        ("Date", S), ("DayOfWeek", S), ("WeekOfYear", I), ("Month", I), ("Season", S),
    ),
    "london_holidays": _schema(("Date", S), ("Festivity", S)),
    "washington_holidays": _schema(("Date", S), ("Festivity", S)),
    "london_journeys": _schema(
        ("rental_id", L), ("duration", I), ("bike_id", I), ("end_date", S), ("end_station_id", I),
        ("end_station_name", S), ("start_date", S), ("start_station_id", I),
        ("start_station_name", S),
    ),
    "washington_trips": _schema(
        ("duration", I), ("start_date", TS), ("end_date", TS), ("start_station_number", I),
        ("start_station", S), ("end_station_number", I), ("end_station", S),
        ("bike_number", S), ("member_type", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
# These keep the column names they come with, so they may bring further columns; the others are renamed by position.
NAMED_TABLES = ("calendar_days", "london_holidays", "washington_holidays")

# Standard column names, applied by position to the raw tables.
LONDON_STATION_COLUMNS = [
    "DockingStationID", "DockingStationName", "StreetName", "VillageLocality", "Latitude",
    "Longitude", "NumberDockingPoints", "InstallationDate", "RemovalDate", "CurrentStatus",
]
WASHINGTON_TERMINAL_COLUMNS = [
    "Address", "TerminalNumber", "Latitude", "Longitude", "NumberDockingPoints",
]
WASHINGTON_TRIP_COLUMNS = [
    "Duration", "StartDate", "EndDate", "StartStationNumber", "StartStation",
    "EndStationNumber", "EndStation", "BikeNumber", "Membertype",
]
# End columns come before start columns, as in the journey exports.
LONDON_JOURNEY_COLUMNS = [
    "RentalId", "Duration", "BikeId", "EndDate", "EndStationId", "EndStationName",
    "StartDate", "StartStationId", "StartStationName",
]

UNIFIED_TRIP_SCHEMA = _schema(
    ("city", S), ("rental_id", L), ("start_time", TS), ("end_time", TS), ("duration_s", I),
    ("start_station_id", I), ("start_station_name", S), ("end_station_id", I),
    ("end_station_name", S), ("bike", S), ("member_type", S),
)
