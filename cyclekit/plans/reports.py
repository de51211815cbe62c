"""The two exploration jobs: every profile report of the dimension tables and of the trip tables.

Each job writes one long table with a row per report row and returns it:
(dataset, stage, report, row), where ``row`` is the report row as JSON.  All
reports are small aggregates evaluated as independent branches of one job,
each reading only the columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclekit.operators.profile import (
    column_values,
    describe_columns,
    describe_rows,
    distinct_counts,
    key_profile,
    missing_counts,
    null_count_row,
    null_counts,
    preview,
    range_rows,
    rank_rows,
    row_count,
    schema_report,
    value_counts,
    value_range,
)
from cyclekit.plans.cleaning import (
    clean_calendar_days,
    clean_london_journeys,
    clean_london_holidays,
    clean_london_stations,
    clean_washington_holidays,
    clean_washington_terminals,
    clean_washington_trips,
    mark_station_status,
    rename_london_journeys,
)
from cyclekit.operators.reshape import rename_positional
from cyclekit.sources.schemas import LONDON_STATION_COLUMNS
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table


def _as_rows(dataset: str, stage: str, report: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), F.lit(stage).alias("stage"),
                     F.lit(report).alias("report"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))


def _collect(parts: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [_as_rows(*p) for p in parts])


def dimension_exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the five station and calendar tables, before and after cleaning.

    The tables are small and fixed in size; the reports are written as one table.
    """
    stations_raw = read_table(spark, base_dir, "london_stations")
    stations_marked = mark_station_status(rename_positional(stations_raw, LONDON_STATION_COLUMNS))
    stations = clean_london_stations(stations_raw)
    terminals = clean_washington_terminals(read_table(spark, base_dir, "washington_terminals"))
    calendar_raw = read_table(spark, base_dir, "calendar_days")
    calendar = clean_calendar_days(calendar_raw)
    lh_raw = read_table(spark, base_dir, "london_holidays")
    lh = clean_london_holidays(lh_raw)
    wh_raw = read_table(spark, base_dir, "washington_holidays")
    wh = clean_washington_holidays(wh_raw)
    sch = lambda df: schema_report(spark, df)
    report = _collect([
        ("london_stations", "renamed", "preview", preview(rename_positional(stations_raw, LONDON_STATION_COLUMNS))),
        ("london_stations", "marked", "row_count", row_count(stations_marked)),
        ("london_stations", "marked", "schema", sch(stations_marked)),
        ("london_stations", "marked", "null_counts", null_counts(stations_marked)),
        ("london_stations", "marked", "describe", describe_columns(stations_marked)),
        ("london_stations", "clean", "schema", sch(stations)),
        ("london_stations", "clean", "null_counts", null_counts(stations)),
        ("london_stations", "clean", "describe", describe_columns(stations)),
        ("london_stations", "clean", "date_coverage", value_range(stations, ["InstallationDate", "RemovalDate"])),
        ("london_stations", "clean", "status_counts", value_counts(stations, "CurrentStatus")),
        ("washington_terminals", "renamed", "preview", preview(terminals)),
        ("washington_terminals", "renamed", "row_count", row_count(terminals)),
        ("washington_terminals", "renamed", "schema", sch(terminals)),
        ("washington_terminals", "renamed", "missing_counts", missing_counts(terminals)),
        ("washington_terminals", "renamed", "describe", describe_columns(terminals)),
        ("washington_terminals", "renamed", "distinct_address", distinct_counts(terminals, ["Address"])),
        ("washington_terminals", "renamed", "key_profile", key_profile(terminals, "TerminalNumber")),
        ("calendar_days", "raw", "preview", preview(calendar_raw)),
        ("calendar_days", "raw", "row_count", row_count(calendar_raw)),
        ("calendar_days", "raw", "schema", sch(calendar_raw)),
        ("calendar_days", "raw", "missing_counts", missing_counts(calendar_raw)),
        ("calendar_days", "raw", "text_range", value_range(calendar_raw, ["Date"])),
        ("calendar_days", "raw", "day_of_week_counts", value_counts(calendar_raw, "DayOfWeek")),
        ("calendar_days", "clean", "schema", sch(calendar)),
        ("calendar_days", "clean", "null_counts", null_counts(calendar)),
        ("calendar_days", "clean", "date_coverage", value_range(calendar, ["Date"])),
        ("calendar_days", "clean", "day_of_week_counts", value_counts(calendar, "DayOfWeek")),
        ("london_holidays", "raw", "preview", preview(lh_raw)),
        ("london_holidays", "raw", "row_count", row_count(lh_raw)),
        ("london_holidays", "raw", "schema", sch(lh_raw)),
        ("london_holidays", "raw", "missing_counts", missing_counts(lh_raw)),
        ("london_holidays", "clean", "schema", sch(lh)),
        ("london_holidays", "clean", "date_coverage", value_range(lh, ["Date"])),
        ("london_holidays", "clean", "festivity_counts", value_counts(lh, "Festivity")),
        ("washington_holidays", "raw", "preview", preview(wh_raw)),
        ("washington_holidays", "raw", "row_count", row_count(wh_raw)),
        ("washington_holidays", "raw", "schema", sch(wh_raw)),
        ("washington_holidays", "raw", "missing_counts", missing_counts(wh_raw)),
        ("washington_holidays", "raw", "festivity_counts", value_counts(wh_raw, "Festivity")),
        ("washington_holidays", "clean", "schema", sch(wh)),
        ("washington_holidays", "clean", "date_coverage", value_range(wh, ["Date"])),
        ("washington_holidays", "clean", "festivity_counts", value_counts(wh, "Festivity")),
    ])
    return write_new_table(spark, report, "dimension_exploration_report")


def _figures(df: DataFrame, name: str, reports: dict[tuple[str, str], Column]) -> DataFrame:
    """Report rows from aggregates over ``df``, each one struct or an array of them, all in one pass."""
    keys = list(reports)
    totals = df.agg(*[reports[key].alias(f"r{i}") for i, key in enumerate(keys)])
    as_json = lambda row: F.to_json(row, {"ignoreNullFields": "false"})
    rows = [F.transform(f"r{i}", as_json) if isinstance(totals.schema[f"r{i}"].dataType, T.ArrayType) else F.array(as_json(F.col(f"r{i}")))
            for i in range(len(keys))]
    found = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(report).alias("report"), row.alias("rows"))
                      for (stage, report), row in zip(keys, rows, strict=True)])
    return (totals.select(F.inline(found)).select(F.lit(name).alias("dataset"), "stage", "report", F.explode("rows").alias("row")))


def _value_reports(values: DataFrame, tops: dict[str, str], distinct: list[str]) -> list[tuple[str, DataFrame]]:
    """Rankings and distinct counts from the counted values of :func:`column_values`."""
    ranked = []
    for report, name in tops.items():
        own = values.where(F.col("column_name") == name).select(F.col("value").alias(name), "n")
        ranked.append((report, rank_rows(own, [F.desc("n"), F.asc_nulls_last(name)], 20, [name, "n"])))
    counted = values.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if((F.col("column_name") == c) & F.col("value").isNotNull()).alias("n_distinct"))
        for c in distinct]).alias("rows"))
    return [*ranked, ("distinct_counts", counted.select(F.inline("rows")))]


def trips_exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of both trip tables: counts, summaries, nulls, spans, distinct values, top stations.

    A stage's counts, summaries and spans are taken in one pass.  Another pass
    counts the values of the columns; these counts are written, as rankings and
    distinct counts all start from them.  Previews read a few rows.  The report
    table is written and returned.
    """
    w = clean_washington_trips(read_table(spark, base_dir, "washington_trips"))
    w_renamed = w.drop("TripID")
    l_raw = read_table(spark, base_dir, "london_journeys")
    l_renamed, lj = rename_london_journeys(l_raw), clean_london_journeys(l_raw)
    w_values = write_new_table(spark, column_values(
        w, ["StartStationNumber", "StartStation", "EndStationNumber", "EndStation", "Membertype"]), "washington_trip_values")
    l_values = write_new_table(spark, column_values(
        lj, ["BikeId", "EndStationId", "EndStationName", "StartStationId", "StartStationName"]), "london_journey_values")
    tops = lambda side: {"top_start_stations": f"StartStation{side}", "top_end_stations": f"EndStation{side}"}
    n_rows = F.struct(F.count(F.lit(1)).alias("n_rows"))
    spans = range_rows(["StartDate", "EndDate"], with_count=False)
    figures = [
        _figures(w, "washington_trips", {
            ("renamed", "describe"): describe_rows(w_renamed), ("renamed", "row_count"): n_rows,
            ("clean", "describe"): describe_rows(w), ("clean", "null_counts"): null_count_row(w),
            ("clean", "time_span"): spans}),
        _figures(l_renamed, "london_journeys", {("renamed", "describe"): describe_rows(l_renamed), ("renamed", "row_count"): n_rows}),
        _figures(lj, "london_journeys", {("clean", "null_counts"): null_count_row(lj), ("clean", "time_span"): spans}),
    ]
    members = w_values.where("column_name = 'Membertype'").select(F.col("value").alias("Membertype"), "n")
    others = _collect([
        ("washington_trips", "renamed", "preview", preview(w_renamed)),
        ("washington_trips", "renamed", "schema", schema_report(spark, w_renamed)),
        ("washington_trips", "clean", "preview", preview(w, 20)),
        *[("washington_trips", "clean", *part) for part in
          _value_reports(w_values, tops(""), ["StartStationNumber", "StartStation", "EndStationNumber", "EndStation"])],
        ("washington_trips", "clean", "member_type_counts", members),
        ("london_journeys", "renamed", "preview", preview(l_renamed)),
        ("london_journeys", "renamed", "schema", schema_report(spark, l_renamed)),
        ("london_journeys", "clean", "schema", schema_report(spark, lj)),
        *[("london_journeys", "clean", *part) for part in
          _value_reports(l_values, tops("Name"), ["BikeId", "EndStationId", "EndStationName", "StartStationId", "StartStationName"])],
    ])
    return write_new_table(spark, reduce(DataFrame.unionByName, [*figures, others]), "trips_exploration_report")
