"""FCFS replay and staffing plans: hand-made cases, monotonicity and plan laws."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from queuepulse.operators import cases as case_ops
from queuepulse.operators import staffing
from queuepulse.plans import case_jobs
from queuepulse.plans.common import history_events
from queuepulse.sources import tables


def test_fcfs_by_hand(spark):
    t0 = datetime(2026, 1, 1, 1, 0, 0)
    # Made-up cases: three arrive together, two agents, one hour of service each.
    rows = [("q", f"c{i}", t0 + timedelta(minutes=m), 1.0, t0 + timedelta(hours=1, minutes=30))
            for i, m in enumerate([0, 0, 10])]
    cases = spark.createDataFrame(
        rows, "queue_name string, case_id string, arrival_time timestamp, service_hours double, "
              "sla_deadline timestamp")
    agents = spark.createDataFrame([("q", 2)], "queue_name string, agents int")
    got = {r["case_id"]: r for r in case_ops.restate_waits(cases, agents).collect()}
    assert got["c0"]["wait_hours"] == 0 and got["c1"]["wait_hours"] == 0
    assert abs(got["c2"]["wait_hours"] - 50 / 60) < 1e-9
    assert got["c2"]["late"] and not got["c0"]["late"]


def test_more_agents_never_wait_longer(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cases = case_ops.case_lifecycle(history_events(spark, folder))
    staff = tables.queues(spark, folder).select(
        "queue_name", F.lit(0).alias("change"), F.lit(1).alias("agents")).unionByName(
        tables.queues(spark, folder).select("queue_name", F.lit(1).alias("change"),
                                            F.lit(2).alias("agents")))
    out = case_ops.replay(cases, staff).toPandas()
    wide = out.pivot_table(index=["queue_name", "case_id"], columns="change", values="wait_hours")
    assert (wide[1] <= wide[0] + 1e-12).all()


def test_best_plans_respect_limits(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    queues = tables.read_table(spark, folder, "work_queues").toPandas().set_index("queue_name")
    best = case_jobs.best_staffing_plan(spark, folder).toPandas()
    assert best["pool"].is_unique
    for _, r in best.iterrows():
        assert r["total_abs_change"] <= 3
        for part in filter(None, r["plan_key"].split(";")):
            name, change = part.rsplit("=", 1)
            q = queues.loc[name]
            assert q["min_agents"] <= q["default_agents"] + int(change) <= q["max_agents"]
    changes = staffing.allowed_changes(tables.read_table(spark, folder, "work_queues"))
    plans = staffing.pool_plans(changes).toPandas()
    assert not plans.duplicated(["pool", "plan_key"]).any()
