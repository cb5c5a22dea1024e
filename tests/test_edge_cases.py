"""Cases at the edges: late and repeated messages, ties, early completions, other storage, steep fits."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from queuepulse.operators import cases, risk
from queuepulse.plans import dashboard_jobs, risk_jobs
from queuepulse.sources import tables

T0 = datetime(2024, 1, 1)


def test_many_ties_do_not_overflow(spark):
    """Three million equal values on the baseline's side."""
    metrics = [f"0.5D AS {m}" for m in risk.COMPARED_METRICS]
    runs = spark.range(3_000_020).selectExpr(
        "id AS run_id", "IF(id < 20, 'more', 'baseline') AS scenario_name", "'q' AS queue_name", *metrics)
    rows = risk.compare_to_baseline(runs).collect()
    assert len(rows) == len(risk.COMPARED_METRICS) and all(r.p_value == 1.0 for r in rows)


def test_timeline_counts_cases_that_end_at_once(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    rows = [("q", "a", at(5.2), None, at(5.4), at(60)), ("q", "b", at(6), at(7), at(9), at(8)), ("q", "c", at(7), None, at(2), at(60))]
    table = spark.createDataFrame(rows, "queue_name string, case_id string, arrival_time timestamp, "
                                        "start_time timestamp, complete_time timestamp, sla_deadline timestamp")
    lines = cases.queue_timeline(table).orderBy("tick").collect()
    assert lines[0].tick == at(5) and lines[-1].tick == at(9)
    for line in lines:
        assert line.wip == sum(r[2] <= line.tick and not r[4] <= line.tick for r in rows)
        assert line.cum_completed == sum(r[4] <= line.tick for r in rows)


def test_alert_history_grows_without_repeats(spark, data_root, tmp_path):
    first = dashboard_jobs.breach_alerts(spark, f"{data_root}/sf0.001", str(tmp_path)).count()
    again = dashboard_jobs.breach_alerts(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert first > 0 and again.count() == again.select("prediction_id").distinct().count() == first
    other = dashboard_jobs.breach_alerts(spark, f"{data_root}/odd", str(tmp_path))
    raised = spark.read.parquet(f"{data_root}/odd/prediction_log.parquet").where("breach_probability >= 0.5")
    assert other.count() == raised.where("not isnan(breach_probability)").select("prediction_id").distinct().count()


def test_aligned_runs_keep_all_columns(spark, data_root):
    runs = spark.read.parquet(f"{data_root}/sf0.001/scenario_runs.parquet").distinct()
    covered = [row[0] for row in runs.where("scenario_name = 'baseline'").select("queue_name").distinct().collect()]
    aligned = risk_jobs.align_scenarios(spark, f"{data_root}/sf0.001")
    assert aligned.columns == runs.columns and len(runs.columns) == 14
    expected = runs.where(F.col("queue_name").isin(covered))
    assert sorted(map(tuple, aligned.collect())) == sorted(map(tuple, expected.collect()))
