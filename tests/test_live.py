"""Live and continuous features from the event stream against a direct range join."""

import os
import tempfile
from datetime import datetime, timedelta

import duckdb
from queuepulse.sources import tables
from queuepulse.streaming import live

LIVE_SQL = """
WITH ticks AS (
  SELECT DISTINCT queue_name,
         to_timestamp((epoch_us(event_time) // 300000000 + k) * 300) AS t
  FROM ev, range(1, 13) r(k)),
f AS (
  SELECT t.queue_name, t.t,
         count(DISTINCT e.case_id) FILTER (WHERE e.event_type = 'ARRIVE'
             AND e.case_id NOT IN (SELECT c.case_id FROM ev c WHERE c.queue_name = t.queue_name
                 AND c.event_type = 'COMPLETE' AND c.event_time >= t.t - INTERVAL 60 MINUTE
                 AND c.event_time < t.t)) AS wip,
         count(*) FILTER (WHERE e.event_type = 'COMPLETE' AND e.event_time >= t.t - INTERVAL 15 MINUTE) AS c15,
         count(*) FILTER (WHERE e.event_type = 'COMPLETE' AND e.event_time >= t.t - INTERVAL 30 MINUTE) AS c30,
         count(*) FILTER (WHERE e.event_type = 'COMPLETE') AS c60,
         count(*) FILTER (WHERE e.event_type = 'START') AS s60,
         count(*) FILTER (WHERE e.event_type = 'ARRIVE' AND e.sla_deadline >= t.t
             AND epoch_us(e.sla_deadline) <= epoch_us(t.t) + CAST(round(q.sla_hours * 0.2 * 3600000000) AS BIGINT)) AS pr,
         sum(CASE WHEN e.event_type <> 'ARRIVE' THEN 0 WHEN e.complexity = 'LOW' THEN 7
                  WHEN e.complexity = 'HIGH' THEN 18 ELSE 10 END) AS bl,
         any_value(q.sla_hours) AS sla_hours, any_value(q.max_agents) AS max_agents
  FROM ticks t JOIN ev e ON e.queue_name = t.queue_name
       AND e.event_time >= t.t - INTERVAL 60 MINUTE AND e.event_time < t.t
  JOIN work_queues q ON q.queue_name = t.queue_name
  GROUP BY t.queue_name, t.t)
SELECT queue_name, t AS snapshot_time, CAST(wip AS DOUBLE) AS wip_count,
       CAST(c15 * 4 AS DOUBLE) AS throughput_15m, CAST(c30 * 2 AS DOUBLE) AS throughput_30m,
       CAST(c60 AS DOUBLE) AS throughput_60m,
       CASE WHEN max_agents = 0 THEN 0.0 ELSE round(least(1.0, s60 / max_agents), 4) END AS utilization_rate,
       round(least(1.0, pr / greatest(1.0, wip)), 4) AS time_pressure,
       round(bl / 10.0, 2) AS complexity_backlog, CAST(sla_hours AS DOUBLE) AS sla_hours,
       CAST((epoch_us(t) // 3600000000) % 24 AS DOUBLE) AS hour_of_day,
       CAST(((epoch_us(t) // 86400000000) + 3) % 7 AS DOUBLE) AS day_of_week,
       CASE WHEN ((epoch_us(t) // 86400000000) + 3) % 7 >= 5 THEN 1.0 ELSE 0.0 END AS is_weekend
FROM f
"""


def test_trailing_hours_add_up_counts_instead_of_copying_events(spark):
    """Made-up events: case b completes, case c completes only after a's and c's arrivals have left the hour."""
    at = lambda minutes: datetime(2024, 1, 1) + timedelta(minutes=minutes)
    events = spark.createDataFrame(
        [("q", case, kind, at(m), "LOW", at(due)) for case, kind, m, due in [
            ("a", "ARRIVE", 0, 62), ("b", "ARRIVE", 3, 500), ("c", "ARRIVE", 4, 500), ("b", "COMPLETE", 5, 500), ("c", "COMPLETE", 66, 500)]],
        "queue_name string, case_id string, event_type string, event_time timestamp, complexity string, sla_deadline timestamp")
    queues = spark.createDataFrame([("q", 1.0, 2)], "queue_name string, sla_hours double, max_agents int")
    counts = live.window_aggregates(events, queues, live.touched_ticks(events))
    rows = {r.snapshot_time: r for r in live.features(counts).collect()}
    assert set(rows) == {at(m) for m in range(5, 126, 5)}
    assert [rows[at(m)].wip_count for m in (5, 10, 60, 65, 70)] == [3, 2, 2, 0, 0]
    assert [rows[at(m)].throughput_15m for m in (10, 20, 25, 70)] == [4, 4, 0, 4]
    assert [rows[at(m)].time_pressure for m in (45, 50, 55, 60, 65)] == [0, 0.5, 0.5, 0.5, 0]
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()  # a sliding window copies every event
