"""Jobs over recorded what-if scenario runs: distributions, tests, tail risk and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuepulse.operators import risk
from queuepulse.plans.case_jobs import apply_scenarios
from queuepulse.session import output_path
from queuepulse.sources import tables


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario run rows with exact copies counted once."""
    return risk.unique_runs(tables.scenario_runs(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution statistics of every run metric per scenario and queue."""
    return risk.risk_distribution(runs(spark, folder))


def compare_to_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-test verdicts of each scenario against the baseline per queue and metric."""
    return risk.compare_to_baseline(runs(spark, folder))


def value_at_risk(spark: SparkSession, folder: str, confidence: float = 0.95) -> DataFrame:
    """Breach-rate value at risk per scenario and queue."""
    return risk.value_at_risk(runs(spark, folder), confidence)


def rank_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios from least to most risky."""
    return risk.rank_scenarios(runs(spark, folder))


def tail_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Worst-case and expected breach rates, baseline queues at risk, best and worst scenario."""
    r = runs(spark, folder)
    return risk.tail_risk(r, risk.rank_scenarios(r))


def risk_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact percentage risk table per scenario and queue."""
    return risk.risk_table(runs(spark, folder))


def _scenarios_present(r: DataFrame) -> list[str]:
    """Scenario names of the runs; there is one per what-if definition, a small set."""
    return [row[0] for row in r.select("scenario_name").distinct().collect()]


def risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Queue-by-scenario map of median breach rates."""
    r = runs(spark, folder)
    return risk.risk_matrix(r, _scenarios_present(r))


def align_scenarios(spark: SparkSession, folder: str, baseline: str = risk.BASELINE) -> DataFrame:
    """Run rows restricted to the queues the baseline covers."""
    recorded = runs(spark, folder)
    return risk.align_scenarios(recorded, baseline).select(*recorded.columns)


def score_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Staffing objective of each scenario over its run KPIs and agent changes."""
    return risk.score_plans(runs(spark, folder), apply_scenarios(spark, folder),
                            tables.queues(spark, folder))


def scenario_risk_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the risk report tables and return one summary row per scenario.

    Tables written (each replaced on a rerun): ``risk_distribution``,
    ``baseline_comparison``, ``tail_risk``, ``risk_table``, ``risk_matrix`` and
    ``scenario_ranking``.  The ranking is read back from its table for the summary.
    """
    r = runs(spark, folder).persist()
    ranking_path = output_path(spark, "scenario_ranking", out_dir)
    risk.rank_scenarios(r).write.mode("overwrite").parquet(ranking_path)
    ranking = spark.read.parquet(ranking_path)
    outputs = {
        "risk_distribution": risk.risk_distribution(r),
        "baseline_comparison": risk.compare_to_baseline(r),
        "tail_risk": risk.tail_risk(r, ranking),
        "risk_table": risk.risk_table(r),
        "risk_matrix": risk.risk_matrix(r, _scenarios_present(r)),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(output_path(spark, name, out_dir))
    summary = risk.scenario_summary(r, ranking)
    summary_path = output_path(spark, "scenario_summary", out_dir)
    summary.write.mode("overwrite").parquet(summary_path)
    r.unpersist()
    return spark.read.parquet(summary_path)


# Reference SQL (DuckDB dialect) stating what the simpler risk queries return.
UNIQUE_RUNS_SQL = "(SELECT DISTINCT * FROM scenario_runs)"

VALUE_AT_RISK_SQL = f"""
SELECT scenario_name, queue_name, round(quantile_cont(breach_rate, 0.95), 4) AS var
FROM {UNIQUE_RUNS_SQL} r GROUP BY scenario_name, queue_name
"""

RISK_TABLE_SQL = f"""
SELECT scenario_name, queue_name,
       round(100 * quantile_cont(breach_rate, 0.1), 1) AS breach_p10_pct,
       round(100 * quantile_cont(breach_rate, 0.5), 1) AS breach_p50_pct,
       round(100 * quantile_cont(breach_rate, 0.9), 1) AS breach_p90_pct,
       round(100 * quantile_cont(utilization, 0.5), 1) AS utilization_p50_pct,
       round(quantile_cont(throughput_per_hour, 0.5), 1) AS throughput_p50
FROM {UNIQUE_RUNS_SQL} r GROUP BY scenario_name, queue_name
"""

RANK_SCENARIOS_SQL = f"""
WITH med AS (
  SELECT scenario_name, queue_name, quantile_cont(breach_rate, 0.5) AS m
  FROM {UNIQUE_RUNS_SQL} r GROUP BY scenario_name, queue_name),
s AS (SELECT scenario_name, avg(m) AS score FROM med GROUP BY scenario_name)
SELECT scenario_name, score,
       CAST(row_number() OVER (ORDER BY score, scenario_name) AS INTEGER) AS rank
FROM s
"""

RISK_DISTRIBUTION_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT scenario_name, queue_name, run_id,
                  CAST(breach_rate AS DOUBLE) AS breach_rate,
                  CAST(avg_wait_time_hours AS DOUBLE) AS avg_wait_time_hours,
                  CAST(p95_wait_time_hours AS DOUBLE) AS p95_wait_time_hours,
                  CAST(utilization AS DOUBLE) AS utilization,
                  CAST(peak_wip AS DOUBLE) AS peak_wip,
                  CAST(throughput_per_hour AS DOUBLE) AS throughput_per_hour,
                  CAST(sla_compliance_rate AS DOUBLE) AS sla_compliance_rate
           FROM {UNIQUE_RUNS_SQL} r)
  ON breach_rate, avg_wait_time_hours, p95_wait_time_hours, utilization, peak_wip,
     throughput_per_hour, sla_compliance_rate
  INTO NAME metric VALUE value),
g AS (
  SELECT scenario_name, queue_name, metric, count(value) AS n, avg(value) AS mean,
         coalesce(stddev_samp(value), 0) AS sd,
         quantile_cont(value, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS q,
         min(value) AS mn, max(value) AS mx
  FROM long GROUP BY ALL)
SELECT scenario_name, queue_name, metric, n, round(mean, 6) AS mean, round(sd, 6) AS sd,
       round(q[1], 6) AS p10, round(q[2], 6) AS p25, round(q[3], 6) AS p50,
       round(q[4], 6) AS p75, round(q[5], 6) AS p90, round(q[6], 6) AS p95,
       round(q[7], 6) AS p99, round(mn, 6) AS min, round(mx, 6) AS max,
       round(mean - 1.96 * sd / sqrt(n), 6) AS ci_low, round(mean + 1.96 * sd / sqrt(n), 6) AS ci_high
FROM g
"""
