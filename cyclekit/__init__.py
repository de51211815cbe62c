"""cyclekit: load, clean and profile bike-hire trip data with Spark.

The package is a set of plain functions over Spark ``DataFrame`` and
``Column`` objects.  Nothing here creates or stops a session; every entry
point takes the caller's ``SparkSession`` and stays lazy until the caller
(or a job that writes a table) runs an action.

Sub-packages:

``sources``    declared raw schemas, table readers, delimited-file readers, sinks
``functions``  column expressions: day-first date parsing, label rules, geometry
``operators``  reusable table operators: renaming, profiling, top-k, graphs, sketches
``plans``      the cleaning pipelines and the analytic jobs built from the operators
``streaming``  incremental loads and running aggregates with Structured Streaming
"""

__version__ = "0.1.0"
