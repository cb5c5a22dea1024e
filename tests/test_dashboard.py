"""Dashboard queries against reference SQL, plus the bucketed previous-row lookup."""

import os
from datetime import datetime, timedelta

import pytest

from queuepulse.operators.partitioning import previous_in_order
from queuepulse.plans import dashboard_jobs as dj
from tests.conftest import assert_same, duck_for

CASES = [
    (dj.queue_status, dj.QUEUE_STATUS_SQL, ["state_id"]),
    (dj.stress_score, dj.STRESS_SCORE_SQL, ["state_id"]),
    (dj.queue_trend, dj.QUEUE_TREND_SQL, ["state_id"]),
    (dj.recent_history, dj.RECENT_HISTORY_SQL, ["queue_name", "pos"]),
    (dj.queue_state_summary, dj.QUEUE_STATE_SUMMARY_SQL, ["queue_name"]),
    (dj.staffing_rule, dj.STAFFING_RULE_SQL, ["queue_name"]),
    (dj.top_factors, dj.TOP_FACTORS_SQL, ["prediction_id", "rank"]),
    (dj.feature_importance, dj.FEATURE_IMPORTANCE_SQL, ["model_version", "rank"]),
    (dj.latest_predictions, dj.LATEST_PREDICTIONS_SQL, ["queue_name", "horizon_hours"]),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, which, job, sql, keys):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck_for(folder).execute(sql).df(), keys)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_range_violations(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = {(r[0], r[1]): list(r[2]) for r in dj.check_snapshot_ranges(spark, folder).collect()}
    want = {(r[0], r[1]): list(r[2]) for r in
            duck_for(folder).execute(dj.CHECK_SNAPSHOT_RANGES_SQL).fetchall()}
    assert got == want


def test_previous_in_order_crosses_buckets(spark):
    t0 = datetime(2026, 1, 1)
    # Made-up readings of two keys spread over several hour buckets, one bucket empty.
    rows = [("a", t0 + timedelta(minutes=m), i, float(i)) for i, m in
            enumerate([0, 10, 70, 200, 201, 300])] + [("b", t0, 100, 5.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i int, v double")
    out = previous_in_order(df, ["k"], ["t", "i"], ["v"], df["i"] * 0 + (df["t"].cast("long") / 3600).cast("long"))
    got = {r["i"]: r["prev_v"] for r in out.collect()}
    assert got == {0: None, 1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0, 5: 4.0, 100: None}
