"""Jobs that hold many distinct values or moments do so in parts, so that no task needs them all."""

from __future__ import annotations

import datetime as dt

from cyclekit.plans import demand, fleet


def _nodes(plan) -> list[str]:
    children = plan.children()
    return [plan.nodeName()] + [n for i in range(children.size()) for n in _nodes(children.apply(i))]


def test_peaks_are_counted_city_by_city(spark, small):
    nodes = _nodes(fleet.peak_bikes_in_use(spark, small)._jdf.queryExecution().optimizedPlan())
    assert nodes[0] == "Union"


def test_peaks_at_midnight(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2020, 1, day, hour)

    trips = spark.createDataFrame([
        ("a", at(1, 22), at(2, 1)),  # carried over midnight
        ("a", at(2, 0), at(2, 2)),  # starts at midnight
        ("a", at(1, 21), at(2, 0)),  # ends at midnight
        ("a", at(2, 5), at(2, 5)), ("a", at(2, 9), None),  # not under way at any moment
        ("a", at(4, 3), at(6, 0)),  # a whole day without a start or an end; over at midnight
    ], "city string, StartDate timestamp_ntz, EndDate timestamp_ntz")
    assert sorted(map(tuple, fleet.daily_peaks(trips).collect())) == [
        ("a", dt.date(2020, 1, 1), 2, at(1, 22)), ("a", dt.date(2020, 1, 2), 2, at(2, 0)),
        ("a", dt.date(2020, 1, 4), 1, at(4, 3)), ("a", dt.date(2020, 1, 5), 1, at(5, 0))]


def test_values_are_counted_a_few_columns_at_a_time(spark, small):
    nodes = _nodes(demand.monthly_delivery_profile(spark, small)._jdf.queryExecution().optimizedPlan())
    assert nodes.count("Generate") == 6  # nine columns of each table, three at a time


def test_monthly_profile_in_parts(spark):
    days = [dt.date(2020, 1, 3), dt.date(2020, 1, 9), dt.date(2020, 2, 1), None]
    df = spark.createDataFrame([(d, "x", i % 2, None) for i, d in enumerate(days)], "day date, label string, n int, empty int")
    whole, parts = (sorted(map(tuple, demand.monthly_profile(df, "t", "day", n).collect()), key=str) for n in (4, 3))
    january = dt.date(2020, 1, 1)
    assert whole == parts and len(parts) == 12
    assert {r[2:] for r in parts if r[1] == january} == {
        ("day", 2, 0, 2, 2), ("label", 2, 0, 1, 1), ("n", 2, 0, 2, 2), ("empty", 2, 2, 0, 0)}
