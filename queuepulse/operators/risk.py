"""Risk statistics over recorded what-if scenario runs.

A run row is one simulated run of one scenario for one queue.  Every statistic
is a grouped aggregate over (scenario, queue[, metric]); percentiles are exact (linear
interpolation), and no task holds the values of a large group.  The rank test groups pooled values by
(scenario, queue, metric, value) first, so its window runs over distinct values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from queuepulse.functions.columns import round_to
from queuepulse.operators.ranking import totals_below
from queuepulse.operators.selection import summarise
from queuepulse.sources.tables import small_side

RUN_METRICS = ["breach_rate", "avg_wait_time_hours", "p95_wait_time_hours", "utilization",
               "peak_wip", "throughput_per_hour", "sla_compliance_rate"]
COMPARED_METRICS = ["breach_rate", "avg_wait_time_hours", "sla_compliance_rate"]
# Metrics where a higher value is the better outcome.
HIGHER_IS_BETTER = ["throughput_per_hour", "sla_compliance_rate"]
PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
BASELINE = "baseline"
GROUP = ["scenario_name", "queue_name"]


def unique_runs(runs: DataFrame) -> DataFrame:
    """Run rows with exact copies removed (a copy shares ``run_id`` and ``queue_name``)."""
    return runs.dropDuplicates(["run_id", "queue_name", "scenario_name"])


def long_metrics(runs: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """``scenario_name, queue_name, run_id, metric, value`` rows, one per run and metric."""
    metrics = metrics or RUN_METRICS
    cast = runs.select("scenario_name", "queue_name", "run_id",
                       *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(["scenario_name", "queue_name", "run_id"], metrics, "metric", "value")


def risk_distribution(runs: DataFrame, digits: int = 6) -> DataFrame:
    """n, mean, sample sd, percentiles, range and a normal 95% interval per scenario, queue, metric."""
    stats = summarise(
        long_metrics(runs), ["scenario_name", "queue_name", "metric"], {"value": PERCENTILES},
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    names = [f"p{int(round(p * 100))}" for p in PERCENTILES]
    return stats.select(
        "scenario_name", "queue_name", "metric", F.col("n").cast("long").alias("n"),
        round_to("mean", digits).alias("mean"), round_to("sd", digits).alias("sd"),
        *[round_to(F.col("value_q")[i], digits).alias(name) for i, name in enumerate(names)],
        round_to("min", digits).alias("min"), round_to("max", digits).alias("max"),
        round_to(F.col("mean") - half, digits).alias("ci_low"),
        round_to(F.col("mean") + half, digits).alias("ci_high"))


@pandas_udf(DoubleType())
def _erfc(x: pd.Series) -> pd.Series:
    return pd.Series(np.frompyfunc(math.erfc, 1, 1)(x.to_numpy(dtype=float)).astype(float))


def compare_to_baseline(runs: DataFrame, baseline: str = BASELINE, min_runs: int = 5,
                        alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney test of each scenario against the baseline per queue and metric.

    The baseline sample of a queue is paired with every other scenario of that
    queue (a replication by the number of scenarios).  Values are first counted
    per (scenario, queue, metric, value, side); mid-ranks come from
    running sums over ranges of those distinct values.  The normal approximation uses the tie
    correction and no continuity correction.
    """
    long = long_metrics(runs, COMPARED_METRICS)
    scen = long.where(F.col("scenario_name") != baseline)
    base = long.where(F.col("scenario_name") == baseline).drop("scenario_name")
    pairs = small_side(scen.select("scenario_name", "queue_name").distinct())
    base_for = base.join(pairs, "queue_name")
    pooled = (scen.select("scenario_name", "queue_name", "metric", "value", F.lit(1).alias("s"))
              .unionByName(base_for.select("scenario_name", "queue_name", "metric", "value",
                                           F.lit(0).alias("s"))))
    keys = ["scenario_name", "queue_name", "metric"]
    counts = pooled.groupBy(*keys, "value").agg(
        F.sum("s").alias("c1"), F.sum(F.lit(1) - F.col("s")).alias("c0"))
    t = F.col("c1") + F.col("c0")
    # Any value on a scale from 0 to 1, in order; nulls come first.
    place = F.coalesce(F.floor(512 * (1 + F.col("value") / (1 + F.abs("value")))), F.lit(-1))
    ranked = totals_below(counts, keys, "value", ["c1", "c0"], place).withColumn(
        "mid", F.col("below_c1") + F.col("below_c0") + (t + 1) / 2.0)
    sums = ranked.groupBy(*keys).agg(
        F.sum("c1").alias("n1"), F.sum("c0").alias("n0"),
        F.sum(F.col("c1") * F.col("mid")).alias("r1"),
        F.sum(F.pow(t.cast("double"), 3) - t).alias("ties"))
    medians = summarise(long, keys, {"value": [0.5]}).select(*keys, F.col("value_q")[0].alias("med"))
    base_med = medians.where(F.col("scenario_name") == baseline).select(
        "queue_name", "metric", F.col("med").alias("base_med"))
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    n = n1 + n0
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    var = n1 * n0 / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    tested = (sums.where((F.col("n1") >= min_runs) & (F.col("n0") >= min_runs))
              .join(medians, keys).join(base_med, ["queue_name", "metric"])
              .withColumn("z", F.when(var > 0, F.abs(u1 - n1 * n0 / 2.0) / F.sqrt(var))))
    p_value = F.when(F.col("z").isNull(), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), _erfc(F.col("z") / math.sqrt(2.0))))
    delta = F.col("med") - F.col("base_med")
    out = tested.select(
        *keys, delta.alias("delta"),
        (F.lit(100.0) * delta / F.greatest(F.abs("base_med"), F.lit(1e-9))).alias("delta_pct"),
        p_value.alias("p_value"))
    good = F.when(F.col("metric").isin(HIGHER_IS_BETTER), F.col("delta") > 0) \
        .otherwise(F.col("delta") < 0)
    return out.withColumn(
        "verdict",
        F.when((F.col("p_value") < alpha) & (F.col("delta") != 0),
               F.when(good, "BETTER").otherwise("WORSE")).otherwise("NEUTRAL"))


def value_at_risk(runs: DataFrame, confidence: float = 0.95) -> DataFrame:
    """The ``confidence`` percentile of breach_rate per scenario and queue, 4 decimals."""
    return summarise(runs, GROUP, {"breach_rate": [confidence]}).select(
        *GROUP, round_to(F.col("breach_rate_q")[0], 4).alias("var"))


def median_breach(runs: DataFrame) -> DataFrame:
    """Median breach_rate per scenario and queue."""
    return summarise(runs, GROUP, {"breach_rate": [0.5]}).select(
        *GROUP, F.col("breach_rate_q")[0].alias("median_breach"))


def rank_scenarios(runs: DataFrame) -> DataFrame:
    """Scenarios ranked by the mean over queues of the queue's median breach rate, lowest first."""
    scores = median_breach(runs).groupBy("scenario_name").agg(
        F.avg("median_breach").alias("score"))
    # One row per scenario: a global order over a scenario-sized frame.
    w = Window.orderBy("score", "scenario_name")
    return scores.select("scenario_name", "score", F.row_number().over(w).cast("int").alias("rank"))


def tail_risk(runs: DataFrame, ranking: DataFrame, baseline: str = BASELINE,
              threshold: float = 0.15) -> DataFrame:
    """One row: worst 90th percentile, mean breach rate, baseline queues at risk, best and worst.

    Group statistics and the ranking are stacked into one frame and reduced by a
    single global aggregate, so no single-row frames are joined.
    """
    groups = summarise(runs, GROUP, {"breach_rate": [0.9]}, F.sum("breach_rate").alias("total"),
                       F.count("breach_rate").alias("cnt")).withColumn("p90", F.col("breach_rate_q")[0])
    at_risk = F.when((F.col("scenario_name") == baseline) & (F.col("p90") > threshold),
                     F.col("queue_name"))
    stacked = (groups.select("p90", "total", "cnt", at_risk.alias("risky"),
                             F.lit(None).cast("string").alias("scenario"),
                             F.lit(None).cast("int").alias("rank"))
               .unionByName(ranking.select(
                   F.lit(None).cast("double").alias("p90"),
                   F.lit(None).cast("double").alias("total"),
                   F.lit(None).cast("long").alias("cnt"),
                   F.lit(None).cast("string").alias("risky"),
                   F.col("scenario_name").alias("scenario"), "rank")))
    mean = F.sum("total") / F.sum("cnt")
    return stacked.agg(
        round_to(F.greatest(F.coalesce(F.max("p90"), F.lit(0.0)), F.lit(0.0)), 4)
        .alias("worst_case_breach_rate"),
        round_to(F.coalesce(mean, F.lit(0.0)), 4).alias("expected_breach_rate"),
        F.sort_array(F.collect_set("risky")).alias("queues_at_risk"),
        F.min_by("scenario", "rank").alias("best_scenario"),
        F.max_by("scenario", "rank").alias("worst_scenario"))


def risk_table(runs: DataFrame) -> DataFrame:
    """Breach-rate percentiles, median utilization (percent) and median throughput per scenario, queue."""
    stats = summarise(runs, GROUP, {"breach_rate": [0.1, 0.5, 0.9], "utilization": [0.5], "throughput_per_hour": [0.5]})
    return stats.select(
        *GROUP, *[round_to(F.col("breach_rate_q")[i] * 100, 1).alias(f"breach_{name}_pct") for i, name in enumerate(("p10", "p50", "p90"))],
        round_to(F.col("utilization_q")[0] * 100, 1).alias("utilization_p50_pct"),
        round_to(F.col("throughput_per_hour_q")[0], 1).alias("throughput_p50"))


def risk_matrix(runs: DataFrame, scenario_names: list[str]) -> DataFrame:
    """Per queue, a map from every scenario in ``scenario_names`` to its median breach rate (0 if absent)."""
    meds = median_breach(runs).groupBy("queue_name").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "scenario_name", round_to("median_breach", 4)))).alias("m"))
    names = F.array(*[F.lit(n) for n in sorted(scenario_names)])
    return meds.select("queue_name", F.map_from_arrays(
        names, F.transform(names, lambda n: F.coalesce(F.col("m")[n], F.lit(0.0))))
        .alias("medians"))


def align_scenarios(runs: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Run rows of queues that the baseline scenario also covers."""
    covered = small_side(runs.where(F.col("scenario_name") == baseline)
                         .select("queue_name").distinct())
    return runs.join(covered, "queue_name", "left_semi")


def scenario_summary(runs: DataFrame, ranking: DataFrame) -> DataFrame:
    """Runs, queues, mean breach rate and rank per scenario."""
    per = runs.groupBy("scenario_name").agg(
        F.countDistinct("run_id").cast("long").alias("runs"),
        F.countDistinct("queue_name").cast("long").alias("queues"),
        F.avg("breach_rate").alias("mean_breach_rate"))
    return per.join(ranking.select("scenario_name", "rank"), "scenario_name", "left")


def score_plans(runs: DataFrame, params: DataFrame, queues: DataFrame,
                baseline: str = BASELINE) -> DataFrame:
    """Staffing objective per scenario over its run KPIs and its agent changes.

    ``params`` are the scenario queue parameters (one row per scenario and
    queue of the queue dimension); the change of a queue is its scenario agents
    minus its default agents.
    """
    per_queue = summarise(
        runs, GROUP, {"breach_rate": [0.5]}, F.avg("breach_rate").alias("b"), F.avg("throughput_per_hour").alias("t"),
        F.avg("utilization").alias("u"), F.avg("sla_compliance_rate").alias("c")).withColumn("med", F.col("breach_rate_q")[0])
    per = per_queue.groupBy("scenario_name").agg(
        F.avg("b").alias("breach"), F.avg("u").alias("util"), F.avg("c").alias("compliance"),
        F.sum("t").alias("throughput"), F.max("med").alias("max_median"))
    q = queues.select("queue_name", "default_agents", "arrival_rate")
    demand = q.agg(F.sum("arrival_rate")).first()[0] or 0.0
    change = (params.join(small_side(q), "queue_name")
              .groupBy("scenario_name")
              .agg(F.avg(F.abs(F.col("agents") - F.col("default_agents"))).alias("mean_change")))
    # One row per scenario: the baseline's breach is read with a frame-wide window.
    everyone = Window.partitionBy()
    scored = (per.join(small_side(change), "scenario_name", "left")
              .withColumn("base_b", F.max(F.when(F.col("scenario_name") == baseline,
                                                 F.col("breach"))).over(everyone))
              .withColumn("demand", F.lit(float(demand))))
    score = (F.lit(-5.0) * F.col("breach")
             + F.least(F.lit(1.0), F.col("throughput") / F.col("demand"))
             - F.lit(0.5) * F.greatest(F.lit(0.0), F.col("util") - 0.95)
             - F.lit(0.1) * F.coalesce("mean_change", F.lit(0.0))
             + F.lit(2.0) * F.greatest(F.lit(0.0), F.col("compliance") - 0.9)
             + F.when(F.col("breach") < F.col("base_b") - 0.005, 1.0).otherwise(0.0)
             - F.when(F.col("max_median") > 0.8, 5.0).otherwise(0.0))
    return scored.select("scenario_name", "breach", "util", "compliance", "throughput",
                         score.alias("score"))
