"""Data-quality jobs: quarantine of unparseable journeys and rule-based trip checks."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import duckdb_day_first_timestamp, parse_day_first_timestamp
from cyclekit.operators.joins import broadcast_if_small
from cyclekit.plans.cleaning import rename_london_journeys
from cyclekit.session import new_output_path
from cyclekit.sources.sinks import write_table
from cyclekit.sources.tables import read_table

CHECKS = ("bad_duration", "end_before_start", "missing_end_station", "unknown_station",
          "repeated_row", "bad_start_time")


def flag_journeys(raw: DataFrame) -> DataFrame:
    """Raw journeys with their parsed times (``__start``, ``__end``) and a ``reason`` when bad.

    Bad: the start time does not parse, or an end time is given and does not
    parse (a missing end time alone is an unreturned bike, not an error).
    """
    start = parse_day_first_timestamp("start_date")
    end = parse_day_first_timestamp("end_date")
    flagged = raw.select("*", start.alias("__start"), end.alias("__end"))
    reason = (F.when(F.col("__start").isNull(), "start_date")
              .when(F.col("end_date").isNotNull() & F.col("__end").isNull(), "end_date"))
    return flagged.withColumn("reason", reason)


def split_journeys(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) from :func:`flag_journeys`: good rows cleaned with their times kept,
    bad rows as raw rental id, start and end text with the reason."""
    raw_columns = [c for c in flagged.columns if c not in ("__start", "__end", "reason")]
    parsed = {"start_date": "__start", "end_date": "__end"}
    good = flagged.where(F.col("reason").isNull()).select(
        *[F.col(parsed.get(c, c)).alias(c) for c in raw_columns])
    bad = flagged.where(F.col("reason").isNotNull()).select("rental_id", "start_date", "end_date", "reason")
    return rename_london_journeys(good), bad


def quarantine_bad_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write good journeys to the cleaned table and bad ones to quarantine; return quarantine.

    Times are parsed once: the flagged rows are persisted (memory, spilling to
    disk) while both tables are written, then released.
    """
    flagged = flag_journeys(read_table(spark, base_dir, "london_journeys")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_journeys(flagged)
        write_table(good, new_output_path(spark, "london_journeys_good"))
        return write_table(bad, new_output_path(spark, "london_journeys_quarantine"))
    finally:
        flagged.unpersist()


def _checks(rows: DataFrame, city: str, start: Column, end: Column, duration: Column,
            start_id: str, end_id: str, known: DataFrame, start_ok: Column) -> DataFrame:
    ids = broadcast_if_small(known.where(F.col("id").isNotNull()).distinct())
    s = ids.select(F.col("id").alias(start_id), F.lit(True).alias("__s_known"))
    e = ids.select(F.col("id").alias(end_id), F.lit(True).alias("__e_known"))
    flagged = rows.join(s, start_id, "left").join(e, end_id, "left")
    unknown = ((F.col(start_id).isNotNull() & F.col("__s_known").isNull())
               | (F.col(end_id).isNotNull() & F.col("__e_known").isNull()))
    flags = {
        "bad_duration": duration.isNull() | (duration <= 0),
        "end_before_start": start.isNotNull() & end.isNotNull() & (end < start),
        "missing_end_station": F.col(end_id).isNull(),
        "unknown_station": unknown,
        "bad_start_time": ~start_ok,
    }
    counts = flagged.agg(*[F.count(F.when(v, 1)).alias(k) for k, v in flags.items()])
    repeated = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__c"))
                .agg(F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("bigint").alias("repeated_row")))
    per_rule = counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("check"), F.col(k).alias("n_rows")) for k in flags])))
    per_rule = per_rule.unionByName(repeated.select(F.lit("repeated_row").alias("check"),
                                                    F.col("repeated_row").alias("n_rows")))
    return per_rule.select(F.lit(city).alias("city"), "check", "n_rows")


def trip_record_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each validity rule, per city and rule (every rule always reported)."""
    london = read_table(spark, base_dir, "london_journeys")
    l_start = parse_day_first_timestamp("start_date")
    l_end = parse_day_first_timestamp("end_date")
    london_known = read_table(spark, base_dir, "london_stations").select(F.col("station_id").alias("id"))
    washington = read_table(spark, base_dir, "washington_trips")
    w_known = read_table(spark, base_dir, "washington_terminals").select(
        F.col("terminal_number").alias("id"))
    return reduce(DataFrame.unionByName, [
        _checks(london, "london", l_start, l_end, F.col("duration"), "start_station_id",
                "end_station_id", london_known, l_start.isNotNull()),
        _checks(washington, "washington", F.col("start_date"), F.col("end_date"),
                F.col("duration"), "start_station_number", "end_station_number", w_known,
                F.col("start_date").isNotNull()),
    ])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views under their names), used by the tests.
_S = duckdb_day_first_timestamp("start_date")
_E = duckdb_day_first_timestamp("end_date")

QUARANTINE_BAD_JOURNEYS_SQL = f"""
SELECT rental_id, start_date, end_date, CASE WHEN {_S} IS NULL THEN 'start_date' ELSE 'end_date' END AS reason
FROM london_journeys WHERE {_S} IS NULL OR (end_date IS NOT NULL AND {_E} IS NULL)"""


def _checks_sql(city: str, table: str, start: str, end: str, start_id: str, end_id: str,
                known: str, start_ok: str) -> str:
    unknown = (f"({start_id} IS NOT NULL AND {start_id} NOT IN (SELECT id FROM {known})) OR "
               f"({end_id} IS NOT NULL AND {end_id} NOT IN (SELECT id FROM {known}))")
    rows = [
        ("bad_duration", "duration IS NULL OR duration <= 0"),
        ("end_before_start", f"{start} IS NOT NULL AND {end} IS NOT NULL AND {end} < {start}"),
        ("missing_end_station", f"{end_id} IS NULL"),
        ("unknown_station", unknown),
        ("bad_start_time", f"NOT ({start_ok})"),
    ]
    parts = [f"SELECT '{city}' AS city, '{name}' AS \"check\", count(*) FILTER (WHERE {cond}) AS n_rows "
             f"FROM {table}" for name, cond in rows]
    parts.append(f"SELECT '{city}', 'repeated_row', CAST((SELECT count(*) FROM {table}) - "
                 f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)")
    return "\nUNION ALL ".join(parts)


TRIP_RECORD_CHECKS_SQL = (
    _checks_sql("london", "london_journeys", _S, _E, "start_station_id", "end_station_id",
                "(SELECT station_id AS id FROM london_stations WHERE station_id IS NOT NULL)",
                f"{_S} IS NOT NULL")
    + "\nUNION ALL "
    + _checks_sql("washington", "washington_trips", "start_date", "end_date", "start_station_number",
                  "end_station_number",
                  "(SELECT terminal_number AS id FROM washington_terminals WHERE terminal_number IS NOT NULL)",
                  "start_date IS NOT NULL"))
