"""Graph rank, learned models and sketches against brute force or held-out accuracy (rows made up)."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from meterline.operators import graph, sketches


def _brute_force_pagerank(edges, damping=0.85, steps=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[index[a], index[b]] += x
        out[index[a]] += x
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        lost = sum(r[i] for i in range(n) if out[i] == 0)
        r = (1 - damping) / n + damping * (flow + lost / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    trips = [(1, 2)] * 5 + [(2, 3)] * 2 + [(3, 1)] * 4 + [(1, 1)] * 3 + [(2, 4)] + [(5, 1)] * 2
    facts = spark.createDataFrame(trips, "PickupLocationId int, DropLocationId int")
    ranks = {r.node: r.score for r in graph.pagerank(graph.flow_edges(facts)).collect()}
    weighted = {}
    for a, b in trips:
        weighted[(a, b)] = weighted.get((a, b), 0) + 1
    expected = _brute_force_pagerank([(a, b, x) for (a, b), x in weighted.items()])
    assert set(ranks) == set(expected)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for node, score in expected.items():
        assert abs(ranks[node] - score) < 1e-9


def _trips_with_signal(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        d = rng.uniform(0.3, 12)
        hour = rng.randrange(24)
        slow = 1.6 if 7 <= hour <= 9 or 16 <= hour <= 18 else 1.0
        minutes = float(round(3 * d * slow + rng.gauss(0, 1.5)))
        pu, do = rng.randrange(1, 20), rng.randrange(1, 20)
        amount = 3.0 + 2.5 * d + 0.4 * minutes + rng.gauss(0, 0.5)
        rows.append((pu, do, hour, d, minutes, amount))
    df = spark.createDataFrame(rows, "PickupLocationId int, DropLocationId int, hour int, TripDistance double, TripTimeInMinutes double, TotalAmount double")
    return df.withColumn("PickupTime", F.make_timestamp_ntz(F.lit(2024), F.lit(2), F.lit(1), F.col("hour"), F.lit(0), F.lit(0))).drop("hour")


def test_approx_distinct_routes_within_five_percent(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(300), rng.randrange(300), "A") for _ in range(40000)]
    df = spark.createDataFrame(rows, "PickupLocationId int, DropLocationId int, TaxiType string")
    est = sketches.approx_distinct_routes(df, ["TaxiType"]).first().routes
    exact = len({(a, b) for a, b, _ in rows})
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_routes_bounds(spark):
    rng = random.Random(9)
    rows = [(1, 2)] * 600 + [(3, 4)] * 300 + [(5, 6)] * 120 + [(rng.randrange(7, 60), rng.randrange(7, 60)) for _ in range(9000)]
    df = spark.createDataFrame(rows, "PickupLocationId int, DropLocationId int")
    n = len(rows)
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    got = {(r.PickupLocationId, r.DropLocationId): r.trips for r in sketches.heavy_routes(df).collect()}
    assert len(got) <= 20
    assert all(pair in got for pair, c in exact.items() if c > 0.01 * n)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n and exact[p] >= 0.005 * n for p in got)
