"""Day-first date and time parsing that never raises.

Exports write dates as ``dd/MM/yyyy`` and times as ``dd/MM/yyyy HH:mm:ss``,
with some values unpadded, some without seconds, and some broken.  These
expressions turn a string column into a ``date`` or zone-less
``timestamp_ntz``; anything that does not match the pattern exactly, or
names a day that does not exist (31/02), becomes null.  They work the same
with ANSI mode on or off and never depend on the session time zone, so a
wall-clock time inside a daylight-saving gap is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/four-digit year; day and month with one or two digits (\A and \z anchor the
# whole text: a trailing line break does not match)
DAY_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# the same date, a space, hour:minute and optional :second; hour with one or two digits
DAY_FIRST_TIMESTAMP = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?\z"
# Any other text matches this second alternative instead, leaving every group empty, so the
# rewrite below yields a string no cast accepts.  One regex pass per value.
_ANYTHING_ELSE = r"|(?s)\A.*\z"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_first_date(col: Column | str) -> Column:
    """``d/M/yyyy`` text to ``date``; null when the text is not such a date.

    The text is rewritten to ``yyyy-M-d`` and cast; the cast rejects days that
    do not exist (31/02).
    """
    iso = F.regexp_replace(_as_col(col), DAY_FIRST_DATE + _ANYTHING_ELSE, "$3-$2-$1")
    return iso.try_cast("date")


def parse_day_first_timestamp(col: Column | str) -> Column:
    """``d/M/yyyy H:mm[:ss]`` text to ``timestamp_ntz``; null when it is not such a time.

    Rewritten to ``yyyy-M-d H:mm[:ss]`` and cast without any time zone, so
    wall-clock times are kept exactly as written.
    """
    iso = F.regexp_replace(_as_col(col), DAY_FIRST_TIMESTAMP + _ANYTHING_ELSE, "$3-$2-$1 $4:$5$6")
    return iso.try_cast("timestamp_ntz")


def truncate_to_date(col: Column | str) -> Column:
    """The calendar date of a date or time (the time of day dropped)."""
    return _as_col(col).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, negative when ``end`` is earlier.

    The difference of two wall-clock times does not depend on the session's zone.
    """
    return (_as_col(end) - _as_col(start)).cast("interval second").cast("bigint")


def as_utc(col: Column | str) -> Column:
    """A wall-clock time to the second as the ``timestamp`` of the same time in UTC, whatever the session's zone."""
    return F.timestamp_seconds(seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col))


def from_utc(col: Column | str) -> Column:
    """The wall-clock time that :func:`as_utc` was given."""
    day_zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return day_zero + F.make_dt_interval(secs=F.unix_seconds(_as_col(col)))


def hour_start(col: Column | str) -> Column:
    """Start of the clock hour holding a ``timestamp_ntz``, still zone-less."""
    return F.window(_as_col(col), "1 hour").start


def iso_day_of_week(col: Column | str) -> Column:
    """Day of the week of a date or time: 1 for Monday through 7 for Sunday."""
    return F.weekday(_as_col(col)) + 1


# The same parsing rules in DuckDB's SQL dialect, for reference queries in tests.
def duckdb_day_first_date(col: str) -> str:
    """DuckDB expression: ``d/M/yyyy`` text in ``col`` to DATE, NULL when it is not such a date."""
    p = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    part = lambda g, w: f"lpad(regexp_extract({col}, {p}, {g}), {w}, '0')"
    return (f"(CASE WHEN regexp_matches({col}, {p}) THEN TRY_CAST("
            f"{part(3, 4)} || '-' || {part(2, 2)} || '-' || {part(1, 2)} AS DATE) END)")


def duckdb_day_first_timestamp(col: str) -> str:
    """DuckDB expression: ``d/M/yyyy H:mm[:ss]`` text in ``col`` to TIMESTAMP, else NULL."""
    p = ("'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([01]?[0-9]|2[0-3]):([0-5][0-9])"
         "(:([0-5][0-9]))?$'")
    part = lambda g, w: f"lpad(regexp_extract({col}, {p}, {g}), {w}, '0')"
    sec = f"coalesce(nullif(regexp_extract({col}, {p}, 7), ''), '00')"
    return (f"(CASE WHEN regexp_matches({col}, {p}) THEN TRY_CAST("
            f"{part(3, 4)} || '-' || {part(2, 2)} || '-' || {part(1, 2)} || ' ' || {part(4, 2)}"
            f" || ':' || regexp_extract({col}, {p}, 5) || ':' || {sec} AS TIMESTAMP) END)")
