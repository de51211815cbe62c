"""Operators checked against brute-force versions on small tables built here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclekit.functions.geo import haversine_km
from cyclekit.operators import graph
from cyclekit.operators.graph import connected_components, weighted_pagerank
from cyclekit.operators.percentiles import nearest_rank_percentiles
from cyclekit.operators.profile import describe_columns, top_values, value_range
from cyclekit.operators.reshape import rename_positional
from cyclekit.operators.sequences import with_previous
from cyclekit.operators.sketches import heavy_hitters
from cyclekit.operators.spatial import nearest_neighbours
from cyclekit.sources.sinks import write_new_table


def test_rename_positional_checks_count(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert rename_positional(df, ["A", "B"]).columns == ["A", "B"]
    with pytest.raises(ValueError):
        rename_positional(df, ["A"])
    with pytest.raises(ValueError):
        rename_positional(df, ["A", "B", "C"])


def test_describe_columns_edge_cases(spark):
    rows = [(1, 1.0, "3", None), (2, float("nan"), "x", None), (None, 2.0, " 5", None)]
    df = spark.createDataFrame(rows, "i int, d double, s string, empty string")
    out = {r.column_name: r for r in describe_columns(df).collect()}
    assert out["i"].n == 2 and out["i"].mean == 1.5 and out["i"].min_num == 1.0
    assert math.isnan(out["d"].mean) and math.isnan(out["d"].max_num) and out["d"].min_num == 1.0
    assert out["s"].mean == 4.0 and out["s"].min_text == " 5" and out["s"].max_text == "x"
    assert out["empty"].n == 0 and out["empty"].mean is None and out["empty"].min_text is None
    one = describe_columns(spark.createDataFrame([(7,)], "v int")).first()
    assert one.stddev is None and one.mean == 7.0


def test_describe_columns_on_empty_table(spark):
    out = describe_columns(spark.createDataFrame([], "v int, s string")).collect()
    assert [(r.column_name, r.n, r.mean) for r in out] == [("v", 0, None), ("s", 0, None)]


def test_top_values_ties_and_nulls(spark):
    values = ["b"] * 3 + ["a"] * 3 + [None] * 3 + ["c"] * 5 + ["d"]
    df = spark.createDataFrame([(v,) for v in values], "name string")
    got = [tuple(r) for r in top_values(df, "name", k=4).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3), (4, None, 3)]
    assert len(top_values(df, "name", k=50).collect()) == 5
    assert sorted(map(tuple, top_values(df, "name", k=None).collect())) == [tuple(r) for r in top_values(df, "name", k=50).collect()]


def test_value_range_orders_text_in_binary(spark):
    df = spark.createDataFrame([("31/01/2010",), ("01/12/2018",), (" 02/08/2016",), (None,)], "d string")
    r = value_range(df, ["d"]).first()
    assert (r.n, r.min_value, r.max_value) == (3, " 02/08/2016", "31/01/2010")


def test_nearest_rank_percentiles_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, rng.randint(-50, 500)])) for g in ("a", "b", "c") for _ in range(rng.randint(1, 300))]
    rows += [("hot", 7)] * 500 + [("hot", 8)] + [("hot", v) for v in range(-200, 200)]
    rows += [(None, 3), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    pct = {"p50": 50, "p90": 90, "p99": 99}
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", pct, slices=5).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        for name, pct in (("p50", 50), ("p90", 90), ("p99", 99)):
            position = -(-pct * n // 100)
            assert getattr(got[g], name) == vals[position - 1], (g, name)
        assert got[g].n == n


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(5)
    # one item holds a third of the rows, a few more are frequent, the rest is a long tail
    items = [1] * 3000 + [2] * 400 + [3] * 150 + [4] * 60 + [rng.randint(10, 4000) for _ in range(5400)]
    rows = [("x" if i % 2 else "y", item) for i, item in enumerate(items)]
    df = spark.createDataFrame(rows, "g string, item int").repartition(7)
    support = 0.01
    got = {(r.g, r.item): r.est_n for r in heavy_hitters(df, "g", "item", support).collect()}
    exact = Counter(rows)
    totals = Counter(g for g, _ in rows)
    k = int(round(4 / support)) - 1
    for (g, item), n in exact.items():
        if n > support * totals[g]:
            assert (g, item) in got
    for (g, item), est in got.items():
        n = exact[(g, item)]
        assert n <= est <= n + totals[g] / (k + 1)


def test_with_previous_matches_plain_lag(spark):
    rng = random.Random(11)
    rows = []
    for key in range(6):
        n = 400 if key == 0 else rng.randint(0, 30)   # key 0 is hot
        for i in range(n):
            rows.append((key, rng.randint(0, 20), i, rng.randint(0, 99)))
    df = spark.createDataFrame(rows, "k int, day int, seq int, payload int")
    got = with_previous(df, "k", ["day", "seq"], F.col("day"), ["seq", "payload"])
    got = {(r.k, r.seq): (r.prev.seq, r.prev.payload) if r.prev else None for r in got.collect()}
    by_key = defaultdict(list)
    for k, day, seq, payload in rows:
        by_key[k].append((day, seq, payload))
    for k, items in by_key.items():
        items.sort()
        for i, (_, seq, _) in enumerate(items):
            want = (items[i - 1][1], items[i - 1][2]) if i else None
            assert got[(k, seq)] == want


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 1, 1.0), (4, 1, 5.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    got = {r.id: r.score for r in weighted_pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        push = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                push += r[i] * m[i] / out[i]
        dangling = sum(r[i] for i in range(n) if out[i] == 0)
        r = (1 - d) / n + d * push + d * dangling / n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(c, rng.randint(0, 60), rng.randint(0, 60)) for c in ("a", "b") for _ in range(45)]
    edges += [("a", 100, None), ("b", 200, 201), ("b", 201, 202), ("b", 203, 203)]
    df = spark.createDataFrame(edges, "city string, u int, v int")
    got = {(r.city, r.id): r.component_id for r in connected_components(df, "u", "v", ["city"]).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u, v in edges:
        if u is None or v is None:
            continue
        for x in ((c, u), (c, v)):
            parent.setdefault(x, x)
        a, b = find((c, u)), find((c, v))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x[1])
    want = {x: min(members[find(x)]) for x in parent}
    assert got == want


def test_nearest_neighbours_brute_force(spark):
    # station coordinates made up for the test
    rng = random.Random(9)
    pts = [(i, 51.3 + rng.random() * 0.4, -0.5 + rng.random() * 0.6) for i in range(150)]
    pts += [(500, 51.5, -0.1), (501, 51.5, -0.1)]           # two stations at one spot
    pts += [(600, -33.9, 151.2), (601, 40.7, -74.0)]          # far from everything
    pts += [(700, None, 0.0), (701, float("nan"), 0.0)]       # no coordinates
    df = spark.createDataFrame(pts, "id int, lat double, lon double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_neighbours(df, "id", "lat", "lon").collect()}
    valid = [(i, a, b) for i, a, b in pts if a is not None and not math.isnan(a)]
    dist = spark.createDataFrame([(i, a, b, j, c, d) for i, a, b in valid for j, c, d in valid if i != j],
                                 "i int, a double, b double, j int, c double, d double")
    dist = dist.select("i", "j", haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"))
    best = {}
    for r in dist.collect():
        if r.i not in best or (r.km, r.j) < (best[r.i][1], best[r.i][0]):
            best[r.i] = (r.j, r.km)
    assert set(got) == set(best)
    for i, (j, km) in best.items():
        assert got[i][0] == j and abs(got[i][1] - km) < 1e-9


def test_text_as_double_agrees_with_cast(spark):
    from cyclekit.operators.profile import text_as_double
    texts = ["1", " 2.5 ", "1e3", "0x1p3", "1.0f", "2d", "NaN", "nan", "-Infinity", "inf", "+inf",
             "INFINITY", "abc", "", "  ", "01/02/2011", "12:00", "1,000", "Abbey", "Member", ".5",
             "-.5e-3", "\t7\n", "1 2", "0x", "e", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(text_as_double(F.col("s")).alias("a"), F.col("s").try_cast("double").alias("b")).collect()
    for text, r in zip(texts, rows):
        same = (r.a == r.b) or (r.a is not None and r.b is not None and math.isnan(r.a) and math.isnan(r.b))
        assert same, (text, r.a, r.b)


def test_profile_operators_accept_awkward_names(spark):
    from cyclekit.operators.profile import (distinct_counts, key_profile, missing_counts, null_counts,
                                            value_counts)
    df = spark.createDataFrame([(1, "x", None), (2, None, 1.5), (2, "y", float("nan"))],
                               "`station id` int, `name.v2` string, `lat` double")
    assert null_counts(df).first().asDict() == {"station id": 0, "name.v2": 1, "lat": 1}
    assert missing_counts(df).first().asDict() == {"station id": 0, "name.v2": 1, "lat": 2}
    assert {tuple(r) for r in distinct_counts(df, ["station id", "name.v2"]).collect()} == {
        ("station id", 2), ("name.v2", 2)}
    assert key_profile(df, "station id").first().n_distinct == 2
    assert sorted(r.n for r in value_counts(df, "name.v2").collect()) == [1, 1, 1]
    assert [tuple(r) for r in top_values(df, "station id", 1).collect()] == [(1, 2, 2)]
    assert {r.column_name for r in describe_columns(df).collect()} == {"station id", "name.v2", "lat"}


def test_profile_operators_on_empty_tables(spark):
    from cyclekit.operators.profile import distinct_counts, null_counts, row_count
    df = spark.createDataFrame([], "a int, b string")
    assert row_count(df).first().n_rows == 0
    assert null_counts(df).first().asDict() == {"a": 0, "b": 0}
    assert [tuple(r) for r in distinct_counts(df, ["a", "b"]).collect()] == [("a", 0), ("b", 0)]
    assert top_values(df, "b").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf001):
    from cyclekit.plans import profiles, trips
    top = profiles.top_start_stations_london(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(top)
    nulls = profiles.null_counts_london_journeys(spark, sf001)
    assert _plan(nulls).count("FileScan parquet") == 1
    described = profiles.describe_london_journeys(spark, sf001)
    assert _plan(described).count("FileScan parquet") == 1
    for df in (top, nulls, described, trips.daily_trips_calendar(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_broadcast_if_small_checks_the_size(spark):
    from cyclekit.operators.joins import broadcast_if_small
    small_side = spark.range(10).withColumnRenamed("id", "k")
    big_side = spark.range(1000).withColumnRenamed("id", "k")
    assert broadcast_if_small(big_side, max_rows=100) is big_side
    hinted = broadcast_if_small(small_side, max_rows=100)
    assert hinted is not small_side
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(big_side.join(hinted, "k"))
        assert "BroadcastHashJoin" in plan
        assert "BroadcastHashJoin" not in _plan(big_side.join(broadcast_if_small(big_side, 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fill_days_fills_gaps_with_zero(spark):
    import datetime as dt
    from cyclekit.operators.timeseries import fill_days
    rows = [("a", dt.date(2020, 1, 1), 3), ("a", dt.date(2020, 1, 4), 1), ("b", dt.date(2020, 2, 28), 2),
            ("b", dt.date(2020, 3, 1), 5)]
    df = spark.createDataFrame(rows, "city string, d date, n long")
    got = sorted(tuple(r) for r in fill_days(df, ["city"], "d", ["n"]).collect())
    assert got == [("a", dt.date(2020, 1, 1), 3), ("a", dt.date(2020, 1, 2), 0), ("a", dt.date(2020, 1, 3), 0),
                   ("a", dt.date(2020, 1, 4), 1), ("b", dt.date(2020, 2, 28), 2), ("b", dt.date(2020, 2, 29), 0),
                   ("b", dt.date(2020, 3, 1), 5)]


def test_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "write_new_table", lambda s, df, name: written.append(name) or write_new_table(s, df, name))
    chain = spark.range(3000).selectExpr("id AS u", "id + 1 AS v").union(spark.createDataFrame([(9000, 9000), (None, 9001)], "u long, v long"))
    got = connected_components(chain, "u", "v").groupBy("component_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 3001), (9000, 1)]
    assert written.count("component_links") <= 40
