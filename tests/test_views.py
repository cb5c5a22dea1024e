"""Dashboard tables, drift indexes and queue dependencies against plain Python, on rows made up for the tests."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from queuepulse.operators import dashboard, graph, stability

T0 = datetime(2024, 1, 1)
EPOCH = datetime(1970, 1, 1)
micros = lambda t: (t - EPOCH) // timedelta(microseconds=1)


def states(spark, n=90):
    rng = random.Random(6)
    rows = [(i, rng.choice("abc"), T0 + timedelta(minutes=rng.randrange(600)), rng.randrange(90), rng.randrange(20), round(rng.random(), 3),
             round(rng.random() / 2, 3), rng.random(), rng.random(), rng.random() * 9, rng.random() * 30, 24.0, rng.random() * 30) for i in range(n)]
    names = ["state_id", "queue_name", "observed_at", "wip", "agents", "utilization", "breach_rate", "breach_prob_1h", "breach_prob_4h",
             "avg_wait_hours", "throughput", "sla_hours", "arrivals_per_hour"]
    return spark.createDataFrame(rows, names), pd.DataFrame(rows, columns=names)


def test_scaled_state(spark):
    table, rows = states(spark)
    found = dict(table.select("state_id", dashboard.scaled_vector(table)).collect())
    for r in rows.itertuples():
        raw = (r.wip / 60, r.utilization, r.breach_rate, r.avg_wait_hours / 8, r.arrivals_per_hour / 25, r.agents / 15, r.sla_hours / 48, r.throughput / 25)
        assert found[r.state_id] == pytest.approx([min(1, x) for x in raw])


def test_operations_view(spark):
    table, rows = states(spark)
    found = {r.queue_name: r for r in dashboard.operations_view(table, 5).collect()}
    for queue, own in rows.sort_values(["observed_at", "state_id"]).groupby("queue_name"):
        last, row = own.iloc[-1], found[queue]
        rates = own.breach_rate.tolist()
        assert (row.wip, row.observed_at) == (last.wip, last.observed_at.to_pydatetime())
        assert row.breach_history == pytest.approx([100 * x for x in rates[-5:]], abs=0.051)
        assert row.trend == ("improving" if rates[-1] - rates[-2] < -0.01 else "degrading" if rates[-1] - rates[-2] > 0.01 else "stable")
        assert row.status == ("critical" if rates[-1] > 0.2 else "warning" if rates[-1] > 0.1 else "healthy")
        assert row.action == ("add" if rates[-1] > 0.15 else "remove" if last.utilization < 0.5 else "hold")


def test_breach_reduction(spark):
    advice = spark.createDataFrame([(2, 0.9, 0.4), (-1, 0.85, 0.1), (-1, 0.3, 0.0), (0, 0.9, 0.9)], "change int, utilization double, breach_rate double")
    assert dashboard.breach_reduction(advice).first().estimate == pytest.approx(round(0.3 * 2 * 0.9 * 0.4 - 0.05, 3))
    assert dashboard.breach_reduction(advice.limit(0)).first().estimate == 0


def test_top_alerts(spark):
    rng, now, life = random.Random(7), T0 + timedelta(hours=5), timedelta(hours=4)
    rows = []
    for i in range(60):
        at = T0 + timedelta(minutes=10 * rng.randrange(40))
        seen = at + timedelta(minutes=rng.randrange(200)) if rng.random() < 0.5 else None
        rows.append((f"{i:02}", "q", "HIGH", rng.randrange(5) / 5, at, rng.random() < 0.7, seen))
    table = spark.createDataFrame(rows, "alert_id string, queue_name string, alert_level string, breach_prob double, triggered_at timestamp, "
                                        "is_acknowledged boolean, acknowledged_at timestamp")
    active = [r for r in rows if now - life < r[4] <= now and not (r[5] and r[6] and r[6] <= now)]
    want = [r[0] for r in sorted(active, key=lambda r: (-r[3], now - r[4], r[0]))][:10]
    found = dashboard.top_alerts(table, micros(now), life // timedelta(microseconds=1), 10).orderBy("rank").collect()
    assert [r.alert_id for r in found] == want and [r["rank"] for r in found] == list(range(1, 11))


def test_stability_index(spark):
    rng = np.random.default_rng(8)
    groups = {"same": (rng.normal(0, 1, 300), rng.normal(0, 1, 200)), "moved": (rng.normal(0, 1, 300), rng.normal(1, 1, 200)),
              "few": (rng.normal(0, 1, 300), rng.normal(0, 1, 5)), "flat": (np.ones(50), np.ones(50))}
    rows = [(k, side, float(v)) for k, sides in groups.items() for side, values in zip(("expected", "actual"), sides) for v in values]
    found = {r.k: r for r in stability.psi_report(spark.createDataFrame(rows, "k string, side string, value double"), ["k"]).collect()}
    assert found["few"].psi is None and found["flat"].psi == 0 and found["moved"].level == "significant"
    for k in ("same", "moved"):
        expected, actual = groups[k]
        edges = np.unique(np.quantile(expected, np.arange(11) / 10))
        e, a = (np.histogram(v, edges)[0] + 1e-10 for v in (expected, actual))
        e, a = e / e.sum(), a / a.sum()
        assert found[k].psi == pytest.approx(((a - e) * np.log(a / e)).sum(), rel=1e-6)
        assert found[k].out_of_range == ((actual < edges[0]) | (actual > edges[-1])).sum()


def test_dependencies_and_neighbours(spark):
    rng, names = np.random.default_rng(9), ["a", "b", "c", "still"]
    wip = pd.DataFrame({n: rng.integers(0, 9, 80).astype(float) for n in names})
    wip["b"], wip["still"] = wip["a"].shift(2).fillna(0) + rng.random(80), 4.0
    rows = [(n, T0 + i * timedelta(minutes=5), float(wip[n][i])) for n in names for i in range(80)]
    table = spark.createDataFrame(rows, "queue_name string, snapshot_time timestamp, wip_count double")
    scores = graph.lagged_correlations(table, names, lag=2)
    found = {(r.src, r.dst): r.score for r in scores.collect()}
    assert set(found) == {(x, y) for x in "abc" for y in "abc" if x != y}
    for (x, y), score in found.items():
        assert score == pytest.approx(np.corrcoef(wip[x][:-2], wip[y][2:])[0, 1])
    edges = graph.top_k_edges(scores, 1)
    best = {r.src: r.dst for r in edges.collect()}
    assert best == {x: max((y for y in "abc" if y != x), key=lambda y: found[x, y]) for x in "abc"} and best["a"] == "b"
    weights = {x: {y: math.exp(found[x, y]) / sum(math.exp(found[x, z]) for z in "abc" if z != x) for y in "abc" if y != x} for x in "abc"}
    near = graph.neighbour_features(table, graph.top_k_edges(scores, 3), ("wip_count",)).collect()
    assert len(near) == len(rows)
    for r in near:
        i = (r.snapshot_time - T0) // timedelta(minutes=5)
        one = {x: sum(w * wip[y][i] for y, w in weights[x].items()) for x in weights}
        two = {x: sum(w * one[y] for y, w in weights[x].items()) for x in weights}
        assert (r.wip_count_hop1, r.wip_count_hop2) == pytest.approx((one.get(r.queue_name, 0), two.get(r.queue_name, 0)))
