"""Profiling operators: counts, missing values, summaries, ranges and top-k.

Each operator returns a small DataFrame and reads its input once: all of a
report's figures go into a single aggregation, so the scan is shared and
Spark combines partial results on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cyclekit.functions.missing import is_missing
from cyclekit.operators.numbering import numbered_rows

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


# Text made only of characters that can occur in a number as Spark's cast reads it (digits,
# sign, point, exponent, hex digits and marks, f/d suffixes, NaN, Infinity), with blanks
# around it.  This superset test leaves results unchanged and spares the cast, which is slow
# on text that fails, for names and dates: they fail at their first '/', space or other letter.
_MAY_BE_NUMBER = r"^[\x00-\x20]*[-+.0-9a-fA-FxXpPnNiItTyY]+[\x00-\x20]*$"


def text_as_double(col: Column) -> Column:
    """Text read as a double where it is a number (as Spark's cast reads it), else null."""
    return F.when(col.rlike(_MAY_BE_NUMBER), col.try_cast("double"))


def col(name: str) -> Column:
    """A column by its exact name, even if the name holds spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """One row with the number of rows (``n_rows``), all-null rows included."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows"))
    if label is not None:
        out = out.select(F.lit(label).alias("table_name"), "n_rows")
    return out


def null_count_row(df: DataFrame) -> Column:
    """The row of :func:`null_counts` as an aggregate."""
    return F.struct(*[F.count_if(col(c).isNull()).alias(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one bigint column per input column: the number of nulls."""
    return df.agg(null_count_row(df).alias("row")).select("row.*")


def missing_counts(df: DataFrame, nan_text: bool = True) -> DataFrame:
    """Like :func:`null_counts`, but NaN (and NaN text in string columns) count as missing."""
    return df.agg(*[
        F.count(F.when(is_missing(c, _type(df, c), nan_text), 1)).alias(c) for c in df.columns
    ])


def missing_counts_long(df: DataFrame, nan_text: bool, stage: str | None = None) -> DataFrame:
    """Missing counts as rows (column_name, n_missing, n_rows), in one pass."""
    aggs = [F.count(F.lit(1)).alias("__n_rows")]
    aggs += [
        F.count(F.when(is_missing(c, _type(df, c), nan_text), 1)).alias(f"__m{i}")
        for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("n_missing"))
        for i, c in enumerate(df.columns)
    ])
    out = wide.select(F.inline(rows), F.col("__n_rows").alias("n_rows"))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def describe_rows(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The rows of :func:`describe_columns` as an aggregate: an array of one struct per column."""
    rows, null_d, null_s = [], F.lit(None).cast("double"), F.lit(None).cast("string")
    for c in columns or df.columns:
        is_text = isinstance(_type(df, c), T.StringType)
        if not is_text and not isinstance(_type(df, c), _NUMERIC):
            continue
        value = col(c)
        num = text_as_double(value) if is_text else value.cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(num).alias("mean"),
            F.stddev_samp(num).alias("stddev"),
            (null_d if is_text else F.min(num)).alias("min_num"),
            (null_d if is_text else F.max(num)).alias("max_num"),
            (F.min(value) if is_text else null_s).alias("min_text"),
            (F.max(value) if is_text else null_s).alias("max_text"),
        ))
    return F.array(*rows)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summary statistics with one typed row per numeric or string column.

    Columns: column_name, n, mean, stddev, min_num, max_num, min_text, max_text.
    For numbers: non-null count, mean, sample standard deviation (null below
    two values), min and max.  For strings: mean and standard deviation of
    the values that read as numbers, and min and max in binary text order.
    Date, time and boolean columns are left out.  One aggregation covers all
    columns.
    """
    return df.agg(describe_rows(df, columns).alias("rows")).select(F.inline("rows"))


def range_rows(columns: Sequence[str], with_count: bool = True) -> Column:
    """The rows of :func:`value_range` as an aggregate: an array of one struct per column."""
    return F.array(*[
        F.struct(F.lit(c).alias("column_name"), *([F.count(col(c)).alias("n")] if with_count else []),
                 F.min(col(c)).alias("min_value"), F.max(col(c)).alias("max_value"))
        for c in columns])


def value_range(df: DataFrame, columns: Sequence[str], with_count: bool = True) -> DataFrame:
    """Per column: non-null count (``n``), smallest and largest value, in one pass.

    Dates and times compare in time order, strings in binary text order.
    All listed columns must share one type.
    """
    return df.agg(range_rows(columns, with_count).alias("rows")).select(F.inline("rows"))


def column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of every column as text, with its rows: (column_name, value, n).

    One scan and one shuffle serve all columns; a hot value is counted on the
    map side first.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values of each column, as rows (column_name, n_distinct).

    All columns share one aggregation; Spark expands each row once per
    column and de-duplicates (column, value) pairs on the map side, so the
    shuffle carries distinct values, not rows.
    """
    wide = df.agg(*[F.count_distinct(col(c)).alias(f"d{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("n_distinct"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def key_profile(df: DataFrame, name: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Rows, distinct non-null values, smallest and largest value of an identifier.

    ``extra`` aggregates are computed in the same pass.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(col(name)).alias("n_distinct"),
        F.min(col(name)).alias("min_value"),
        F.max(col(name)).alias("max_value"),
        *extra,
    )


def value_counts(df: DataFrame, name: str, count_name: str = "n") -> DataFrame:
    """Rows per distinct value of ``name``; null is a group of its own. No order."""
    return df.groupBy(col(name)).agg(F.count(F.lit(1)).alias(count_name))


def top_values(df: DataFrame, name: str, k: int | None = 20, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``name``, or all of them without ``k``, with their rank from 1.

    Ties go to the smaller value in binary order, null last.  The grouped
    counts are combined on the map side; only the top ``k`` rows reach the
    final sort (TakeOrderedAndProject), and without ``k`` every task ranks a
    range of the counts, so no step holds all groups at once.
    """
    counts = value_counts(df, name, count_name)
    order = [col(count_name).desc(), col(name).asc_nulls_last()]
    if k is None:
        return numbered_rows(counts, "value_counts", *order).select((F.col("row") + 1).cast("int").alias("rank"), col(name), col(count_name))
    return rank_rows(counts, order, k, [name, count_name])


def rank_rows(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str],
              rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order``, numbered 1..k in a leading ``rank`` column.

    ``order`` may only refer to columns of ``df``.  The limit runs before the
    numbering, so the window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col(rank_name).cast("int").alias(rank_name), *[col(c) for c in columns])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a bounded top-n)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def schema_report(spark: SparkSession, df: DataFrame, stage: str | None = None) -> DataFrame:
    """Column names and lower-case type names of ``df``, numbered from 1 in column order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    out = spark.createDataFrame(rows, "position int, column_name string, data_type string")
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def duckdb_describe(source: str, numeric: Sequence[str], text: Sequence[str],
                    order: Sequence[str]) -> str:
    """DuckDB SQL with the rows of :func:`describe_columns` over ``source`` (a table or subquery)."""
    parts = []
    for c in order:
        if c in numeric:
            parts.append(
                f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
                f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_num, "
                f"max({c})::DOUBLE AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text "
                f"FROM {source}")
        elif c in text:
            parts.append(
                f"SELECT '{c}', count({c}), avg(TRY_CAST({c} AS DOUBLE)), "
                f"stddev_samp(TRY_CAST({c} AS DOUBLE)), NULL::DOUBLE, NULL::DOUBLE, "
                f"min({c}), max({c}) FROM {source}")
    return "\nUNION ALL ".join(parts)
