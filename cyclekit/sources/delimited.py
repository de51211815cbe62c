"""Delimited text readers for station lists and trip exports.

Files are read with a declared schema (no inference pass), a header row per
file, RFC-4180 quoting (a quote inside a quoted field is doubled), empty
fields as null, and white space kept as written.  Malformed rows fail the
read instead of turning into nulls, so no value is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def has_line_breaks_in_fields(spark: SparkSession, path: str, pattern: str | None = None) -> bool:
    """Whether a quoted field may go on in the next line: then some line has an odd number of quotes."""
    lines = spark.read.option("pathGlobFilter", pattern or "*").text(path)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(lines.where(quotes % 2 == 1).limit(1).count())


def _read(spark: SparkSession, path: str, schema: T.StructType | None, sep: str, check_header: bool,
          multi_line: bool | None, pattern: str | None = None) -> DataFrame:
    if multi_line is None:
        multi_line = has_line_breaks_in_fields(spark, path, pattern)
    reader = (spark.read
              .option("sep", sep)
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "")
              .option("encoding", "UTF-8")
              .option("mode", "FAILFAST")
              # with enforceSchema off, every file's header must match the schema's names in order
              .option("enforceSchema", not check_header))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in reader.csv(path).columns])
    return reader.schema(schema).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ";",
                   check_header: bool = True, multi_line: bool | None = None) -> DataFrame:
    """Read one delimited file (or several) with a header row into ``schema``.

    Without a schema every column is kept, as text, under its name in the header.
    A file is read by many tasks unless a quoted field holds a line break, which
    makes each file a single task.  A scan of the text finds out; ``multi_line``
    says so beforehand and spares it.
    """
    return _read(spark, path, schema, sep, check_header, multi_line)


def read_delimited_files(spark: SparkSession, folder: str, schema: T.StructType | None = None, sep: str = ",",
                         pattern: str | None = None, check_header: bool = True,
                         multi_line: bool | None = None) -> DataFrame:
    """Read every delimited file in ``folder`` (or those matching ``pattern``) as one table.

    Each file's header row is skipped and, with ``check_header``, compared to
    the schema: a file whose columns come in another order fails the read
    rather than producing misaligned rows.  Repeated rows are kept.
    ``multi_line`` is as in :func:`read_delimited`.
    """
    return _read(spark, folder, schema, sep, check_header, multi_line, pattern)
