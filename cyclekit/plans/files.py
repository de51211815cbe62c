"""Jobs that start from delimited files: clean all seven datasets, or profile files nobody has declared."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclekit.operators.profile import col, distinct_counts
from cyclekit.plans import cleaning
from cyclekit.sources.delimited import has_line_breaks_in_fields, read_delimited
from cyclekit.sources.schemas import NAMED_TABLES, RAW_SCHEMAS
from cyclekit.sources.sinks import write_new_table

CLEANERS = {
    "london_stations": cleaning.clean_london_stations,
    "washington_terminals": cleaning.clean_washington_terminals,
    "calendar_days": cleaning.clean_calendar_days,
    "london_holidays": cleaning.clean_london_holidays,
    "washington_holidays": cleaning.clean_washington_holidays,
    "london_journeys": cleaning.clean_london_journeys,
    "washington_trips": cleaning.clean_washington_trips,
}
TRIP_TABLES = ("london_journeys", "washington_trips")


def separator(name: str) -> str:
    """Trip exports are separated by commas, the reference tables by semicolons."""
    return "," if name in TRIP_TABLES else ";"


def read_raw_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the delimited file or folder of raw table ``name`` with its declared types.

    Calendar and holiday files may have further columns, kept as text.  For
    the other tables a different number of columns is an error.
    """
    multi_line = has_line_breaks_in_fields(spark, path)
    found, declared = read_delimited(spark, path, sep=separator(name), multi_line=multi_line).columns, RAW_SCHEMAS[name]
    if name in NAMED_TABLES:
        if missing := set(declared.fieldNames()) - set(found):
            raise ValueError(f"{name} lacks the columns {sorted(missing)}")
        types = {f.name: f.dataType for f in declared}
        fields = [T.StructField(c, types.get(c, T.StringType())) for c in found]
    else:
        if len(found) != len(declared):
            raise ValueError(f"{name} must have {len(declared)} columns, but has {found}")
        fields = [T.StructField(c, f.dataType) for c, f in zip(found, declared, strict=True)]
    return read_delimited(spark, path, T.StructType(fields), sep=separator(name), multi_line=multi_line)


def _null_counts(names: Sequence[str]) -> list[Column]:
    """Rows, and values of each column by its place in ``names``, as aggregates."""
    return [F.count(F.lit(1)).alias("n"), *[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(names)]]


def _change(before: Mapping[str, int], after: Mapping[str, int], key: str) -> Column:
    """Rows and nulls of a column before and after cleaning, from both stages' :func:`_null_counts`."""
    counts = {"n_read": before["n"], "n_written": after["n"],
              "n_null_read": before["n"] - before[key], "n_null_written": after["n"] - after[key]}
    return F.struct(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])


def clean_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Clean the delimited files of each table in ``paths``, write the tables, report each column's change.

    One row per table and cleaned column: rows and nulls before and after
    cleaning, and distinct cleaned values.  The surrogate trip id is not listed.
    Rows and nulls are counted while the table is written, so the files are
    not parsed again for them.
    """
    reports = []
    for name, path in paths.items():
        raw = read_raw_files(spark, path, name)
        read, kept = Observation(), Observation()
        cleaned = CLEANERS[name](raw.observe(read, *_null_counts(raw.columns)))
        names = [c for c in cleaned.columns if c != "TripID"]
        written = write_new_table(spark, cleaned.observe(kept, *_null_counts(names)), f"{name}_clean")
        changes = F.create_map(*chain.from_iterable(
            (F.lit(c), _change(read.get, kept.get, f"c{i}")) for i, c in enumerate(names)))
        reports.append(distinct_counts(written, names).withColumn("change", changes[F.col("column_name")])
                       .select(F.lit(name).alias("table_name"), "column_name", "change.*", "n_distinct"))
    return reduce(DataFrame.unionByName, reports)


def _kind(value: Column) -> Column:
    """The narrowest type that a text fits, ``nan`` for text reading NaN, or ``string``; null for null.

    The tests end at the first that holds, so most values need few of them.
    """
    whole = value.rlike(r"\A[+-]?[0-9]+\z")
    return (F.when(value.isNull(), None)
            .when(whole, F.when(value.try_cast("int").isNotNull(), "int")
                  .when(value.try_cast("bigint").isNotNull(), "bigint").otherwise("double"))
            .when(value.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), "double")
            .when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull(), "date")
            .when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
                  & value.try_cast("timestamp_ntz").isNotNull(), "timestamp")
            .when(F.lower(value).isin("true", "false"), "boolean")
            .when(F.lower(F.trim(value)) == "nan", "nan").otherwise("string"))


def profile_file(spark: SparkSession, path: str, name: str, sep: str) -> DataFrame:
    """Type, missing and distinct values of every column of a delimited file or folder.

    Each column's distinct values are counted first, in one shuffle for all
    columns; a type fits when every value does.  Text reading NaN is a number
    and counts as missing.
    """
    rows = read_delimited(spark, path, sep=sep)
    cells = F.array(*[F.struct(F.lit(i).alias("position"), col(c).alias("value"))
                      for i, c in enumerate(rows.columns, 1)])
    values = (rows.select(F.inline(cells)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("kind", _kind(F.col("value"))))
    kind = F.col("kind")
    fits = {"int": ["int"], "bigint": ["int", "bigint"], "double": ["int", "bigint", "double", "nan"],
            "date": ["date"], "timestamp": ["timestamp"], "boolean": ["boolean"]}
    found = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(kind.isNull() | (kind == "nan"), F.col("n"))).alias("n_missing"),
        F.count("kind").alias("n_distinct"),
        *[F.bool_and(kind.isin(narrower)).alias(f"is_{wide}") for wide, narrower in fits.items()])
    data_type = F.coalesce(*[F.when(F.col(f"is_{wide}"), wide) for wide in fits], F.lit("string"))
    header = spark.createDataFrame(list(enumerate(rows.columns, 1)), "position int, column_name string")
    return header.join(found, "position", "left").select(
        F.lit(name).alias("table_name"), "position", "column_name", data_type.alias("data_type"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_missing", "n_distinct")])


def profile_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """:func:`profile_file` for each table in ``paths``, as one report."""
    return reduce(DataFrame.unionByName,
                  [profile_file(spark, path, name, separator(name)) for name, path in paths.items()])
