"""Per-episode summaries of staffing decision scores.

An episode is one recorded run of one scenario; each of its queue rows is a
decision step, scored with the staffing objective on that row's KPIs.  Scores
are summarised per episode and then across the episodes of each scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def step_scores(runs: DataFrame) -> DataFrame:
    """The staffing objective of each run row (no change term: runs record no staffing moves)."""
    demand = F.col("total_arrivals") / F.greatest(F.col("sim_horizon_hours"), F.lit(1e-9))
    score = (F.lit(-5.0) * F.col("breach_rate")
             + F.least(F.lit(1.0), F.col("throughput_per_hour") / F.greatest(demand, F.lit(1e-9)))
             - F.lit(0.5) * F.greatest(F.lit(0.0), F.col("utilization") - 0.95)
             + F.lit(2.0) * F.greatest(F.lit(0.0), F.col("sla_compliance_rate") - 0.9))
    return runs.withColumn("score", score)


def episode_summary(steps: DataFrame) -> DataFrame:
    return steps.groupBy("scenario_name", "run_id").agg(
        F.sum("score").alias("total"), F.avg("score").alias("mean"),
        F.stddev_pop("score").alias("sd"), F.min("score").alias("min"),
        F.max("score").alias("max"), F.count(F.lit(1)).alias("steps"),
        F.avg("breach_rate").alias("breach"), F.avg("sla_compliance_rate").alias("compliance"))


def policy_summary(steps: DataFrame) -> DataFrame:
    """Across each scenario's episodes: mean, deviation and range of totals, mean breach and compliance."""
    ep = episode_summary(steps)
    return ep.groupBy("scenario_name").agg(
        F.count(F.lit(1)).cast("long").alias("episodes"),
        F.avg("total").alias("mean_total"), F.stddev_pop("total").alias("sd_total"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"),
        F.avg("mean").alias("mean_step_score"), F.avg("steps").alias("mean_steps"),
        F.avg("breach").alias("mean_breach_rate"), F.avg("compliance").alias("mean_compliance"))
