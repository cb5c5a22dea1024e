"""Scenario replays against a plain Python replay, and as input of the risk report."""

import heapq
import math
import os
from collections import defaultdict

from queuepulse.plans import case_jobs, risk_jobs
from queuepulse.sources import tables

HOUR = 3_600_000_000


def expected_kpis(spark, folder):
    """Arrivals, completions in time, breaches and mean wait per scenario, queue and period."""
    base = {row.queue_name: row.arrival_rate for row in tables.queues(spark, folder).collect()}
    queues, out = defaultdict(list), {}
    micros = lambda t: round((t - t.min.replace(year=1970)).total_seconds() * 1_000_000)
    for row in case_jobs.case_lifecycle(spark, folder).where("service_hours >= 0").collect():
        queues[row.queue_name].append((micros(row.arrival_time), row.case_id, row.service_hours))
    weight = lambda p: 1.8 * p.high_share + 0.7 * p.low_share + p.medium_share
    params = case_jobs.apply_scenarios(spark, folder).collect()
    usual = {p.queue_name: weight(p) for p in params if p.scenario_name == "baseline"}
    for p in params:
        rate = math.floor(10_000 * p.arrival_rate / base[p.queue_name] + 0.5)
        runs = defaultdict(list)
        for i, (arrival, case, hours) in enumerate(sorted(queues[p.queue_name])):
            copies = ((i + 1) * rate + 5_000) // 10_000 - (i * rate + 5_000) // 10_000
            runs[arrival // (8 * HOUR)] += [(arrival, hours * weight(p) / usual[p.queue_name])] * copies
        for period, cases in runs.items():
            free, end, done, missed, waits = [-math.inf] * p.agents, (period + 1) * 8 * HOUR, 0, 0, []
            for arrival, hours in cases:
                start = max(arrival, heapq.heappop(free))
                finish = round(start + hours * HOUR)
                heapq.heappush(free, start + hours * HOUR)
                done += finish < end
                missed += finish < end and finish > arrival + round(p.sla_hours * HOUR)
                waits += [(start - arrival) / HOUR] if round(start) < end else []
            out[p.scenario_name, p.queue_name, period] = (len(cases), done, missed, round(sum(waits) / max(len(waits), 1), 6))
    return out


def test_replay_matches_plain_python(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    found = case_jobs.replay_scenarios(spark, folder, str(tmp_path)).collect()
    epoch = lambda t: round((t - t.min.replace(year=1970)).total_seconds() * 1_000_000) // (8 * HOUR)
    assert {(r.scenario_name, r.queue_name, epoch(r.period_start)): (
        r.total_arrivals, r.total_completed, r.total_breached, round(r.avg_wait_time_hours, 6)) for r in found
    } == expected_kpis(spark, folder)
    assert len({r.scenario_name for r in found}) > 1 and all(0 <= r.utilization <= 1 for r in found)
    ranked = risk_jobs.rank_scenarios(spark, str(tmp_path)).collect()
    assert {r.scenario_name for r in ranked} == {r.scenario_name for r in found}
