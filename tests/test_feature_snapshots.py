import datetime as dt
import os

import pytest

from pyspark.sql import Row

from conftest import assert_same, duck_for
from queuepulse.operators.events import clean_case_events
from queuepulse.operators.features import SNAPSHOT_COLUMNS, feature_snapshots
from queuepulse.plans.common import snapshots
from queuepulse.plans.snapshot_jobs import FEATURE_SNAPSHOTS_SQL, build_feature_snapshots

UTC = dt.timezone.utc


def ts(h, m=0, s=0):
    return dt.datetime(2026, 2, 2, h, m, s, tzinfo=UTC)


def test_matches_statement_at_small_scale(spark, sf0001):
    got = build_feature_snapshots(spark, sf0001)
    want = duck_for(sf0001).execute(FEATURE_SNAPSHOTS_SQL).fetchdf()
    assert got.columns == SNAPSHOT_COLUMNS
    assert_same(got, want, ["queue_name", "snapshot_time"])


def test_matches_statement_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    got = snapshots(spark, folder)
    want = duck_for(folder).execute(FEATURE_SNAPSHOTS_SQL).fetchdf()
    assert_same(got, want, ["queue_name", "snapshot_time"])


def _events(spark, rows):
    schema = ("event_id string, case_id string, queue_name string, event_type string, "
              "event_time timestamp, complexity string, sla_deadline timestamp, "
              "ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def _queues(spark):
    return spark.createDataFrame(
        [Row(queue_id=1, queue_name="A", sla_hours=2.0, arrival_rate=1.0, min_agents=1,
             default_agents=2, max_agents=4)])


def test_boundaries(spark):
    rows = [
        # a completion exactly on a tick counts in the 15-minute window for four ticks
        ("e1", "c1", "A", "ARRIVE", ts(9, 0), "LOW", ts(10, 0), ts(9, 0)),
        ("e2", "c1", "A", "COMPLETE", ts(10, 0), None, ts(10, 0), ts(10, 0)),
        # an open case whose deadline falls on a tick: pressure there, overdue after
        ("e3", "c2", "A", "ARRIVE", ts(10, 2), "HIGH", ts(10, 30), ts(10, 2)),
        # a completion without an arrival adds nothing to WIP arrivals
        ("e4", "c3", "A", "COMPLETE", ts(10, 40), None, None, ts(10, 40)),
        # a redelivery of e3 is counted once
        ("e3", "c2", "A", "ARRIVE", ts(10, 2), "HIGH", ts(10, 30), ts(11, 0)),
    ]
    events = clean_case_events(_events(spark, rows), _queues(spark))
    out = {r["snapshot_time"].astimezone(UTC).strftime("%H:%M"): r
           for r in feature_snapshots(events, _queues(spark)).collect()}
    assert [out[k]["throughput_15m"] for k in ("10:00", "10:05", "10:10", "10:15", "10:20")] == \
        [4.0, 4.0, 4.0, 4.0, 0.0]
    assert out["09:55"]["breach_label"] == 0
    assert out["10:30"]["time_pressure"] == 1.0 and out["10:30"]["breach_label"] == 0
    assert out["10:35"]["time_pressure"] == 0.0 and out["10:35"]["breach_label"] == 1
    assert out["10:05"]["wip_count"] == 1.0
    assert out["10:00"]["complexity_backlog"] == 0.7
    assert out["10:05"]["complexity_backlog"] == 1.8
    assert out["10:40"]["wip_count"] == 0.0
    assert out["10:40"]["hour_of_day"] == 10.0 and out["10:40"]["day_of_week"] == 0.0
