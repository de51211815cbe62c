"""The command-line runner resolves jobs by module path and runs them."""

from __future__ import annotations

import tempfile

import pytest

from cyclekit.__main__ import main, resolve
from cyclekit.plans import trips


def test_resolve_names_a_job():
    assert resolve("plans.trips.daily_trip_counts") is trips.daily_trip_counts
    with pytest.raises(SystemExit):
        resolve("plans.trips.no_such_job")
    with pytest.raises(SystemExit):
        resolve("daily_trip_counts")


def test_main_writes_the_result(spark, small):
    out = tempfile.mkdtemp(prefix="cyclekit-cli-") + "/result"
    assert main(["plans.profiles.row_counts", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 7
