"""Read the raw tables with their declared schemas, batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclekit.sources.schemas import NAMED_TABLES, RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema.

    A table with missing, additional or reordered columns is an error, and so
    are values that do not match the declared types.  Only the calendar and
    holiday tables may have further columns, in any order; they are kept.
    """
    path, declared = table_path(base_dir, name), RAW_SCHEMAS[name]
    found = spark.read.parquet(path).schema
    if name in NAMED_TABLES and set(declared.fieldNames()) <= set(found.fieldNames()):
        types = {field.name: field for field in declared}
        return spark.read.schema(T.StructType([types.get(field.name, field) for field in found])).parquet(path)
    if found.fieldNames() != declared.fieldNames():
        raise ValueError(f"{name} must have the columns {declared.fieldNames()}, but has {found.fieldNames()}")
    return spark.read.schema(declared).parquet(path)


def stream_path(base_dir: str, name: str) -> str:
    """The table's path for a stream: matches one file as well as a folder of part files."""
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read, as a stream, the parquet files of raw table ``name`` arriving in ``source_dir``.

    ``source_dir`` is a landing folder or a path from :func:`stream_path`.
    ``file_glob`` selects the table's files when a landing folder holds other
    files too; it defaults to ``<name>*.parquet`` there.  ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format("parquet")
    if file_glob or not source_dir.endswith(".parquet"):
        reader = reader.option("pathGlobFilter", file_glob or f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)
