"""Approximate, sampled and learned outputs checked against exact answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cyclekit.operators import profile
from cyclekit.plans import cleaning, learning, reports, stations, trips
from cyclekit.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_bikes_within_five_percent(spark, root, which):
    sf001 = f"{root}/{which}"
    got = {r.station_id: r for r in stations.approx_distinct_bikes_per_station(spark, sf001).collect()}
    j = read_table(spark, sf001, "london_journeys").where(F.col("start_station_id").isNotNull())
    exact = j.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_distinct("bike_id").alias("d")).collect()
    assert set(got) == {r.start_station_id for r in exact}
    for r in exact:
        assert got[r.start_station_id].n_trips == r.n
        assert abs(got[r.start_station_id].approx_bikes - r.d) <= 0.05 * r.d + 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, root, which):
    sf001 = f"{root}/{which}"
    u = trips.load_unified_trips(spark, sf001).where(F.col("duration_s").isNotNull())
    values = {}
    for r in u.select("city", "duration_s").collect():
        values.setdefault(r.city, []).append(r.duration_s)
    for r in trips.approx_duration_quantiles(spark, sf001).collect():
        vals = sorted(values[r.city])
        n = len(vals)
        assert r.n == n and r.value in set(vals)
        lo, hi = vals.index(r.value) + 1, n - vals[::-1].index(r.value)   # ranks holding the value
        assert lo <= n * (r.q + 0.01) and hi >= n * (r.q - 0.01)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_top_start_stations_guarantees(spark, root, which):
    sf001 = f"{root}/{which}"
    u = trips.load_unified_trips(spark, sf001).where(F.col("start_station_id").isNotNull())
    exact = Counter((r.city, r.start_station_id) for r in u.select("city", "start_station_id").collect())
    totals = Counter(city for city, _ in exact.elements())
    got = {(r.city, r.station_id): r.est_n for r in trips.approx_top_start_stations(spark, sf001).collect()}
    for key, n in exact.items():
        if n > 0.01 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        n = exact[key]
        assert n >= 0.005 * totals[key[0]]
        assert n <= est <= n + 0.005 * totals[key[0]]


def test_sample_size_per_city(spark, sf001):
    sample = trips.sample_trips_by_city(spark, sf001)
    sizes = Counter(r.city for r in sample.select("city").collect())
    totals = {"london": read_table(spark, sf001, "london_journeys").count(),
              "washington": read_table(spark, sf001, "washington_trips").count()}
    for city, n in totals.items():
        assert abs(sizes[city] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    population = Counter(tuple(r) for r in trips.load_unified_trips(spark, sf001).collect())
    for row, k in Counter(tuple(r) for r in sample.collect()).items():
        assert population[row] >= k


def test_member_type_classifier_auc(spark, sf001):
    scored = learning.member_type_classifier(spark, sf001).withColumn(
        "label", F.when(F.col("member_type") == "Casual", 1.0).otherwise(0.0))
    labelled = read_table(spark, sf001, "washington_trips").where(
        F.col("member_type").isin("Member", "Casual")
        & (F.col("start_date") >= F.lit("2018-07-01").cast("timestamp_ntz")))
    assert scored.count() == labelled.count()
    assert scored.where((F.col("p_casual") < 0) | (F.col("p_casual") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_casual", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_station_usage_clusters_cover_every_active_station(spark, sf001):
    rows = learning.station_usage_clustering(spark, sf001).collect()
    journeys = cleaning.clean_london_journeys(read_table(spark, sf001, "london_journeys")).where("StartDate is not null")
    departures = Counter(r.StartStationId for r in journeys.select("StartStationId").collect())
    assert {r.station_id: r.departures for r in rows} == departures and len(rows) == len(departures)
    assert all(0 <= r.weekend_share <= 1 and 0 <= r.rush_hour_share <= 1 for r in rows)


def test_station_usage_clusters_recover_commuters_and_leisure(spark):
    # made-up stations: 1-10 used at rush hours, 11-20 at weekend middays, 21-40 at any time
    rng = random.Random(4)
    monday, rows = dt.datetime(2018, 1, 1), []
    for station in range(1, 41):
        for _ in range(rng.randint(60, 200)):
            day, hour = rng.randrange(7), rng.randrange(24)
            if station <= 20 and rng.random() < 0.6:
                day, hour = (rng.randrange(5), rng.choice((7, 8, 17))) if station <= 10 else (rng.choice((5, 6)), rng.randint(10, 15))
            rows.append((station, monday + dt.timedelta(days=day, hours=hour)))
    counts = learning.station_slot_counts(spark.createDataFrame(rows, "StartStationId int, StartDate timestamp_ntz"))
    got = {r.station_id: r.usage_type for r in learning.cluster_stations(counts).collect()}
    assert got == {s: "commuter" if s <= 10 else "leisure" if s <= 20 else "mixed" for s in range(1, 41)}


def test_daily_demand_forecast_covers_next_week(spark, sf001):
    out = learning.daily_demand_forecast(spark, sf001).collect()
    days = sorted({r.forecast_date for r in out})
    assert len(days) == 7
    assert all(r.forecast_departures >= 0 for r in out)
    per_station = Counter(r.station_id for r in out)
    assert set(per_station.values()) == {7}


def test_exploration_reports_cover_each_dataset(spark, small):
    dims = reports.dimension_exploration_report(spark, small)
    assert {r.dataset for r in dims.select("dataset").distinct().collect()} == {
        "london_stations", "washington_terminals", "calendar_days", "london_holidays",
        "washington_holidays"}
    trip_reports = reports.trips_exploration_report(spark, small)
    counts = {(r.dataset, r.report): r.row for r in trip_reports.where("report = 'row_count'").collect()}
    assert '"n_rows":%d' % read_table(spark, small, "london_journeys").count() in counts[
        ("london_journeys", "row_count")]


def test_trip_reports_share_their_scans(spark, small, monkeypatch):
    written = []
    write = reports.write_new_table
    monkeypatch.setattr(reports, "write_new_table", lambda session, df, name: written.append(df) or write(session, df, name))
    found = reports.trips_exploration_report(spark, small)
    scans = [line for df in written for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if re.search("Relation.*(start_station|StartStation)", line)]
    assert len(scans) == 8  # per table: values, previews, and one pass for each stage's figures
    rows = {}
    for r in found.collect():
        rows.setdefault((r.dataset, r.stage, r.report), []).append(json.loads(r.row))
    london = cleaning.clean_london_journeys(read_table(spark, small, "london_journeys"))
    as_json = lambda df: [json.loads(x) for x in df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0]]
    for report, df in (("null_counts", profile.null_counts(london)), ("top_end_stations", profile.top_values(london, "EndStationName")),
                       ("time_span", profile.value_range(london, ["StartDate", "EndDate"], with_count=False)),
                       ("distinct_counts", profile.distinct_counts(london, ["BikeId", "EndStationId", "EndStationName", "StartStationId",
                                                                            "StartStationName"]))):
        assert sorted(map(str, rows["london_journeys", "clean", report])) == sorted(map(str, as_json(df)))


def test_washington_pagerank_solves_its_equations(spark, sf001):
    from cyclekit.plans import networks
    scores = {r.station_id: r.score for r in networks.station_pagerank_washington(spark, sf001).collect()}
    t = read_table(spark, sf001, "washington_trips").where(
        F.col("start_station_number").isNotNull() & F.col("end_station_number").isNotNull())
    w = Counter((r.start_station_number, r.end_station_number)
                for r in t.select("start_station_number", "end_station_number").collect())
    out = Counter()
    for (u, _), c in w.items():
        out[u] += c
    n = len(scores)
    dangling = sum(s for v, s in scores.items() if out[v] == 0)
    incoming = Counter()
    for (u, v), c in w.items():
        incoming[v] += scores[u] * c / out[u]
    assert abs(sum(scores.values()) - 1) < 1e-9
    for v, s in scores.items():
        assert abs(s - (0.15 / n + 0.85 * incoming[v] + 0.85 * dangling / n)) < 1e-9
