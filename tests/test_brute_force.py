"""Jobs without reference SQL, checked against brute-force versions computed here."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cyclekit.plans import cleaning, learning, networks, profiles
from cyclekit.sources.tables import read_table


def test_trip_ids_unique_and_rows_unchanged(spark, odd):
    out = cleaning.washington_trips_clean(spark, odd)
    raw = read_table(spark, odd, "washington_trips")
    ids = [r.TripID for r in out.select("TripID").collect()]
    assert None not in ids and len(set(ids)) == len(ids) == raw.count()
    assert Counter(tuple(r) for r in out.drop("TripID").collect()) == Counter(tuple(r) for r in raw.collect())


def test_preview_has_the_smallest_rental_ids(spark, odd):
    got = profiles.preview_london_journeys(spark, odd).collect()
    ids = sorted(r.rental_id for r in read_table(spark, odd, "london_journeys").select("rental_id").collect())
    assert len(got) == 5
    assert sorted(r.RentalId for r in got) == ids[:5]


def test_london_pagerank_solves_its_equations(spark, sf001):
    scores = {r.station_id: r.score for r in networks.station_pagerank(spark, sf001).collect()}
    j = read_table(spark, sf001, "london_journeys").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    w = Counter((r.start_station_id, r.end_station_id) for r in j.collect())
    out = Counter()
    for (u, _), c in w.items():
        out[u] += c
    n = len(scores)
    assert set(scores) == {u for u, _ in w} | {v for _, v in w}
    dangling = sum(s for v, s in scores.items() if out[v] == 0)
    incoming = Counter()
    for (u, v), c in w.items():
        incoming[v] += scores[u] * c / out[u]
    assert abs(sum(scores.values()) - 1) < 1e-9
    for v, s in scores.items():
        assert abs(s - (0.15 / n + 0.85 * incoming[v] + 0.85 * dangling / n)) < 1e-9


def test_connected_components_match_union_find(spark, odd):
    got = {(r.city, r.station_id): r.component_id
           for r in networks.station_connected_components(spark, odd).collect()}
    pairs = [("london", r.start_station_id, r.end_station_id)
             for r in read_table(spark, odd, "london_journeys").collect()]
    pairs += [("washington", r.start_station_number, r.end_station_number)
              for r in read_table(spark, odd, "washington_trips").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for city, a, b in pairs:
        if a is None or b is None:
            continue
        for x in ((city, a), (city, b)):
            parent.setdefault(x, x)
        ra, rb = find((city, a)), find((city, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x[1])
    assert got == {x: min(members[find(x)]) for x in parent}


def _daily(spark, sf001):
    j = cleaning.clean_london_journeys(read_table(spark, sf001, "london_journeys")).where(
        F.col("StartDate").isNotNull()).select("StartStationId", "StartDate").collect()
    return Counter((r.StartStationId, r.StartDate) for r in j)


def test_forecast_matches_the_rule(spark, sf001):
    got = {(r.station_id, r.forecast_date): r for r in learning.daily_demand_forecast(spark, sf001).collect()}
    daily = _daily(spark, sf001)
    first, last = min(d for _, d in daily), max(d for _, d in daily)
    n_days = (last - first).days + 1
    holidays = {r.Date for r in cleaning.clean_london_holidays(
        read_table(spark, sf001, "london_holidays")).collect() if r.Date is not None}
    network = Counter()
    for (_, d), n in daily.items():
        network[d] += n
    days = [first + dt.timedelta(days=i) for i in range(n_days)]
    ordinary = [d for d in days if d not in holidays]
    overall = sum(network[d] for d in ordinary) / len(ordinary)
    dow_factor = {}
    for w in range(1, 8):
        same = [network[d] for d in ordinary if d.isoweekday() == w]
        dow_factor[w] = (sum(same) / len(same)) / overall
    hol = [network[d] for d in days if d in holidays]
    work = [network[d] for d in ordinary if d.isoweekday() <= 5]
    factor = (sum(hol) / len(hol)) / (sum(work) / len(work))
    totals = Counter()
    for (s, _), n in daily.items():
        totals[s] += n
    assert len(got) == 7 * len(totals)
    for s, total in totals.items():
        for i in range(1, 8):
            day = last + dt.timedelta(days=i)
            want = total / n_days * dow_factor[day.isoweekday()] * (factor if day in holidays else 1.0)
            row = got[(s, day)]
            assert row.is_holiday == (day in holidays)
            assert abs(row.forecast_departures - want) < 1e-9


def test_forecast_backtest_beats_naive_baselines(spark, sf001):
    daily = _daily(spark, sf001)
    last = max(d for _, d in daily)
    as_of = last - dt.timedelta(days=7)
    got = {(r.station_id, r.forecast_date): r.forecast_departures
           for r in learning.daily_demand_forecast(spark, sf001, as_of).collect()}
    history = {k: n for k, n in daily.items() if k[1] <= as_of}
    n_days = (as_of - min(d for _, d in history)).days + 1
    rate = Counter()
    for (s, _), n in history.items():
        rate[s] += n / n_days
    mse = lambda f: sum((f(k) - daily.get(k, 0)) ** 2 for k in got) / len(got)
    ours = mse(lambda k: got[k])
    assert ours < mse(lambda k: 0.0)
    assert ours <= 1.02 * mse(lambda k: rate[k[0]])
