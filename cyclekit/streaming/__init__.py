"""Structured Streaming jobs: incremental loads and running aggregates."""
