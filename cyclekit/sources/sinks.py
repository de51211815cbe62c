"""Write tables to the shared folder and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclekit.session import new_output_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (which must not exist) and return the written table.

    Reading the written files back cuts the lineage: later jobs start from
    the files, so a lost executor never forces a rerun of the cleaning.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    # the columns are known, so no job has to look them up in the files
    return (reader if partition_by else reader.schema(df.schema)).parquet(path)


def write_new_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh path under the shared folder, named after ``name``."""
    return write_table(df, new_output_path(spark, name))
