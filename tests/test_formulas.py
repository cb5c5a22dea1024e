"""Metrics, period figures and window features against plain Python, on rows made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from queuepulse.operators import cases, evaluation, risk, timeseries

T0 = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def scored(spark):
    rng, rows = random.Random(1), []
    for queue, horizon, n in (("a", 1, 150), ("a", 2, 80), ("b", 1, 60)):
        for _ in range(n):
            p = round(rng.random(), 2)
            rows.append((queue, horizon, p, int(rng.random() < p), None if rng.random() < 0.2 else round(p ** 2, 3)))
    rows += [("calm", 1, 0.3, 0, 0.1)] * 3
    schema = "queue_name string, horizon_hours int, p double, y int, breach_probability_calibrated double"
    groups = defaultdict(list)
    for queue, horizon, *rest in rows:
        groups[queue, horizon].append(rest)
    return spark.createDataFrame(rows, schema).persist(), groups


def by_group(df):
    return {(r.queue_name, r.horizon_hours): r for r in df.collect()}


def auc(rows):
    wins = [(p > q) + (p == q) / 2 for p, y, _ in rows if y for q, z, _ in rows if not z]
    return sum(wins) / len(wins) if wins else None


def average_precision(rows):
    positives, seen, total = sum(y for _, y, _ in rows), 0, 0.0
    for level in sorted({p for p, _, _ in rows}, reverse=True):
        above = [y for p, y, _ in rows if p >= level]
        total += sum(above) / len(above) * (sum(above) - seen) / max(positives, 1)
        seen = sum(above)
    return total if positives else None


def gaps(pairs):
    """Expected and largest distance between predicted and true rate over ten bins."""
    bins = defaultdict(list)
    for p, y in pairs:
        bins[sum(p >= i * 0.1 for i in range(1, 10))].append((p, y))
    off = [(len(b), abs(sum(y - p for p, y in b)) / len(b)) for b in bins.values()]
    return sum(n * gap for n, gap in off) / len(pairs), max(gap for _, gap in off)


def brier(pairs):
    return sum((p - y) ** 2 for p, y in pairs) / len(pairs)


def test_probability_metrics(scored):
    df, groups = scored
    ranks, losses, errors = (by_group(f(df)) for f in (evaluation.rank_metrics, evaluation.probability_loss, evaluation.calibration_error))
    alerts, report = by_group(evaluation.confusion_at_threshold(df, 0.7)), by_group(evaluation.calibration_report(df))
    assert set(ranks) == set(losses) == set(errors) == set(alerts) == set(groups)
    for key, rows in groups.items():
        pairs = [(p, y) for p, y, _ in rows]
        assert ranks[key].auc == pytest.approx(auc(rows)) and ranks[key].average_precision == pytest.approx(average_precision(rows))
        assert losses[key].n == len(rows) and losses[key].brier == pytest.approx(brier(pairs))
        assert losses[key].log_loss == pytest.approx(-sum(math.log((p if y else 1 - p) + 1e-12) for p, y in pairs) / len(rows))
        assert (errors[key].ece, errors[key].mce) == pytest.approx(gaps(pairs))
        tp, fp, fn = (sum((p >= 0.7) == hit and y == truth for p, y in pairs) for hit, truth in ((True, 1), (True, 0), (False, 1)))
        found = alerts[key]
        assert (found.tp, found.fp, found.fn, found.tn) == (tp, fp, fn, len(rows) - tp - fp - fn)
        assert found.f1 == pytest.approx(2 * tp / max(2 * tp + fp + fn, 1))
        both = [(p, c, y) for p, y, c in rows if c is not None]
        raw, adjusted = [(p, y) for p, _, y in both], [(c, y) for _, c, y in both]
        assert report[key].brier_improvement == pytest.approx(brier(raw) - brier(adjusted))
        assert (report[key].ece_cal, report[key].mce_cal) == pytest.approx(gaps(adjusted))


def test_evaluation_report(scored):
    df, groups = scored
    report = by_group(evaluation.evaluate(df))
    assert set(report) == set(groups) | {("ALL", 1), ("ALL", 2)}
    firsts = [rows for (_, horizon), rows in groups.items() if horizon == 1]
    known = [auc(rows) for rows in firsts if auc(rows) is not None]
    assert report["ALL", 1].auc == pytest.approx(sum(known) / len(known)) and report["ALL", 1].n == sum(map(len, firsts))
    assert report["ALL", 1].brier == pytest.approx(np.mean([brier([(p, y) for p, y, _ in rows]) for rows in firsts]))
    for row in report.values():
        assert row.passes == (row.auc is not None and row.auc >= 0.88 and row.brier <= 0.12)


def test_forecast_metrics(spark):
    rows = [("a", 1, 10.0, 8.0, 6.0, 9.0), ("a", 1, 5.0, 8.0, 5.0, 9.0), ("a", 1, 3.0, 4.0, None, 7.0), ("a", 1, 1.0, 2.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "queue_name string, horizon_hours int, actual double, volume_forecast double, "
                                     "confidence_lower double, confidence_upper double")
    pinball = lambda errors, q: sum(max(q * e, (q - 1) * e) for e in errors) / len(errors)
    low, high = pinball([4, 0, -1], 0.1), pinball([1, -4, -4, -2], 0.9)
    loss = evaluation.forecast_loss(df).first()
    assert (loss.mse, loss.pinball_10, loss.pinball_90) == pytest.approx(((4 + 9 + 1 + 1) / 4, low, high))
    assert loss.combined == pytest.approx(loss.mse + 0.3 * (low + high))
    cover = evaluation.interval_coverage(df, 0.3).first()
    assert (cover.n, cover.coverage, cover.mean_width, cover.meets_nominal) == (3, pytest.approx(1 / 3), pytest.approx(8 / 3), True)


def test_period_figures(spark):
    rng, rows = random.Random(2), []
    for i in range(200):
        arrival = T0 + timedelta(minutes=rng.randrange(24 * 60))
        start = arrival + timedelta(minutes=rng.randrange(240)) if rng.random() < 0.9 else None
        end = start + timedelta(minutes=rng.randrange(1, 400)) if start and rng.random() < 0.9 else None
        rows.append((rng.choice("xy"), str(i), arrival, start, end, arrival + 4 * HOUR))
    df = spark.createDataFrame(rows, "queue_name string, case_id string, arrival_time timestamp, start_time timestamp, "
                                     "complete_time timestamp, sla_deadline timestamp")
    df = df.selectExpr("*", "(unix_micros(start_time) - unix_micros(arrival_time)) / 3.6e9D AS wait_hours",
                       "(unix_micros(complete_time) - unix_micros(start_time)) / 3.6e9D AS service_hours", "complete_time > sla_deadline AS late")
    queues = spark.createDataFrame([("x", 3), ("y", 0)], "queue_name string, default_agents int")
    found = {(r.queue_name, r.period_start): r for r in cases.period_kpis(df, queues).collect()}
    periods = defaultdict(list)
    for queue, _, *times in rows:
        periods[queue, T0 + (times[0] - T0) // (8 * HOUR) * 8 * HOUR].append(times)
    assert set(found) == set(periods)
    for (queue, begin), own in periods.items():
        row, end = found[queue, begin], begin + 8 * HOUR
        done = [(a, s, c, d) for a, s, c, d in own if c and c < end]
        waits = [(s - a) / HOUR for a, s, _, _ in own if s and s < end]
        missed = sum(c > d for _, _, c, d in done)
        assert (row.total_arrivals, row.total_completed, row.total_breached) == (len(own), len(done), missed)
        assert row.sla_compliance_rate == pytest.approx(1 - missed / len(own)) and row.throughput_per_hour == len(done) / 8
        assert row.eventual_breach_rate == pytest.approx(sum(bool(c and c > d) for _, _, c, d in own) / len(own))
        assert (row.avg_wait_time_hours, row.p95_wait_time_hours) == pytest.approx((np.mean(waits), np.quantile(waits, 0.95)))
        assert row.peak_wip == max(sum(a <= t and not (c and c <= t) for a, _, c, _ in own) for t, *_ in own)
        busy = sum((c - s) / HOUR for _, s, c, _ in done)
        assert row.utilization == pytest.approx(min(1, busy / 24) if queue == "x" else 0)


def test_window_features(spark):
    rng = random.Random(3)
    names = timeseries.LAGGED_COLUMNS
    table = pd.DataFrame([(q, T0 + i * timedelta(minutes=5), *(float(rng.randrange(6)) for _ in names)) for q in "ab" for i in range(40)],
                         columns=["queue_name", "snapshot_time", *names])
    found = timeseries.training_features(spark.createDataFrame(table)).toPandas().sort_values(["queue_name", "snapshot_time"]).reset_index()
    groups = table.groupby("queue_name")
    same = lambda name, want: np.testing.assert_allclose(found[name].astype(float), want.to_numpy(dtype=float), atol=1e-9)
    for name in names:
        for k in (1, 3, 6):
            same(f"{name}_lag{k}", groups[name].shift(k))
        for k in (6, 12):
            same(f"{name}_roll_mean_{k}", groups[name].transform(lambda v: v.rolling(k, min_periods=1).mean()))
        same(f"{name}_roll_std_6", groups[name].transform(lambda v: v.rolling(6, min_periods=1).std().fillna(0)))
    same("breach_velocity", groups["time_pressure"].diff().fillna(0))
    same("saturation_index", table["wip_count"] / table["throughput_60m"].replace(0, 1))


def test_tail_risk_and_matrix(spark):
    rng = random.Random(4)
    rates = {(s, q): [round(rng.random() * top, 3) for _ in range(9)] for s, top in (("baseline", 0.3), ("more", 0.9)) for q in ("a", "b")}
    rates["baseline", "c"] = [0.01] * 4
    runs = spark.createDataFrame([(s, q, v) for (s, q), values in rates.items() for v in values],
                                 "scenario_name string, queue_name string, breach_rate double")
    tail = risk.tail_risk(runs, risk.rank_scenarios(runs)).first()
    high = {key: np.quantile(values, 0.9) for key, values in rates.items()}
    assert tail.worst_case_breach_rate == pytest.approx(max(high.values()), abs=1e-4)
    assert tail.expected_breach_rate == pytest.approx(np.mean(sum(rates.values(), [])), abs=1e-4)
    assert tail.queues_at_risk == sorted(q for (s, q), v in high.items() if s == "baseline" and v > 0.15)
    assert (tail.best_scenario, tail.worst_scenario) == ("baseline", "more")
    matrix = {r.queue_name: r.medians for r in risk.risk_matrix(runs, ["more", "baseline"]).collect()}
    for q in "abc":
        assert matrix[q] == {s: pytest.approx(np.median(rates.get((s, q), [0])), abs=1e-4) for s in ("baseline", "more")}
