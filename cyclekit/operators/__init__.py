"""Reusable table operators over Spark DataFrames."""
