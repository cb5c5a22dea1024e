"""Staffing plans scored by replaying recorded cases under each change.

A staffing pool is a group of queues that can trade agents (the queue type).
Each queue's recorded cases are replayed once per allowed change (-2 to +2
agents within its limits); a plan combines changes on distinct queues of one
pool within an absolute change budget.  Plans are scored from the replayed KPIs
of their pool's queues with the staffing objective, and the best plan per pool
is kept.  Work grows with cases times five changes plus plans times pool size,
never with pairs of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR
from queuepulse.operators.cases import PERIOD_HOURS, replay
from queuepulse.sources.tables import small_side

MAX_STEP, BUDGET = 2, 3
UNPOOLED = "unassigned"


def allowed_changes(queues: DataFrame, max_step: int = MAX_STEP) -> DataFrame:
    """``pool, queue_name, change, agents`` for every change keeping agents within the limits."""
    pool = F.coalesce(F.col("queue_type"), F.lit(UNPOOLED))
    return (queues.select(pool.alias("pool"), "queue_name", "default_agents", "min_agents",
                          "max_agents",
                          F.explode(F.sequence(F.lit(-max_step), F.lit(max_step))).alias("change"))
            .where((F.col("default_agents") + F.col("change"))
                   .between(F.col("min_agents"), F.col("max_agents")))
            .select("pool", "queue_name", "change",
                    (F.col("default_agents") + F.col("change")).alias("agents")))


def move_kpis(cases: DataFrame, changes: DataFrame, queues: DataFrame,
              period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Replayed KPIs per queue and change: breach, wait, utilization, throughput, median breach."""
    replayed = replay(cases, changes, period_hours)
    svc = cases.select("queue_name", "case_id", "service_hours")
    rows = replayed.join(svc, ["queue_name", "case_id"]).withColumn(
        "period", F.floor(F.col("start_us") / F.lit(period_hours * MICROS_PER_HOUR)))
    per_period = rows.groupBy("queue_name", "change", "period").agg(
        F.avg(F.col("late").cast("double")).alias("b"))
    med = per_period.groupBy("queue_name", "change").agg(F.median("b").alias("median_breach"))
    conf = small_side(changes.select("queue_name", "change", "agents"))
    kpi = rows.groupBy("queue_name", "change").agg(
        F.avg(F.col("late").cast("double")).alias("breach"),
        F.avg("wait_hours").alias("wait"),
        F.sum("service_hours").alias("service"),
        F.countDistinct("period").alias("periods"),
        F.count(F.lit(1)).alias("cases"))
    out = kpi.join(conf, ["queue_name", "change"]).join(med, ["queue_name", "change"])
    capacity = F.col("periods") * F.lit(float(period_hours)) * F.col("agents")
    return out.select(
        "queue_name", "change", "agents", "breach", "wait", "median_breach",
        F.when(capacity > 0, F.least(F.lit(1.0), F.col("service") / capacity)).otherwise(0.0)
        .alias("util"),
        (F.col("cases") / (F.col("periods") * F.lit(float(period_hours)))).alias("throughput"))


def pool_plans(changes: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Every plan per pool: non-zero changes on distinct queues with total |change| <= budget.

    Built per pool by extending partial plans with later queues only, so each
    plan is produced once; the plan with no change is included.
    """
    ranked = changes.select("pool", "queue_name", "change", F.dense_rank().over(
        Window.partitionBy("pool").orderBy("queue_name")).alias("i"))
    catalogue = ranked.groupBy("pool").agg(F.collect_list(
        F.when(F.col("change") != 0, F.struct("i", "queue_name", "change"))).alias("all"))
    empty = F.array().cast("array<struct<i:int,queue_name:string,change:int>>")
    plans = catalogue.select("pool", empty.alias("plan"), "all")
    frontier = plans
    for _ in range(budget):
        last_i = F.coalesce(F.try_element_at("plan", F.lit(-1))["i"], F.lit(0))
        used = F.aggregate("plan", F.lit(0), lambda acc, m: acc + F.abs(m["change"]))
        ext = frontier.select("pool", "all", "plan", F.explode(F.filter(
            "all", lambda m: (m["i"] > last_i) & (F.abs(m["change"]) + used <= budget))).alias("m"))
        frontier = ext.select("pool", F.concat("plan", F.array("m")).alias("plan"), "all")
        plans = plans.unionByName(frontier)
    key = F.array_join(F.transform("plan", lambda m: F.concat(
        m["queue_name"], F.lit("="), m["change"].cast("string"))), ";")
    return plans.select("pool", key.alias("plan_key"), "plan")


def score_pool_plans(plans: DataFrame, kpis: DataFrame, changes: DataFrame,
                     queues: DataFrame) -> DataFrame:
    """Staffing objective per plan over all queues of its pool (unchanged queues at change 0)."""
    pool_queues = changes.where(F.col("change") == 0).select("pool", "queue_name")
    expanded = plans.join(pool_queues, "pool").withColumn(
        "change", F.coalesce(F.element_at(F.map_from_entries(F.transform(
            "plan", lambda m: F.struct(m["queue_name"], m["change"]))), F.col("queue_name")),
            F.lit(0)))
    rates = queues.select("queue_name", "arrival_rate")
    j = expanded.join(kpis, ["queue_name", "change"]).join(small_side(rates), "queue_name")
    per = j.groupBy("pool", "plan_key").agg(
        F.avg("breach").alias("breach"), F.avg("util").alias("util"),
        F.avg(F.lit(1.0) - F.col("breach")).alias("compliance"),
        F.sum("throughput").alias("throughput"), F.sum("arrival_rate").alias("demand"),
        F.avg(F.abs("change")).alias("mean_change"), F.max("median_breach").alias("max_median"),
        F.sum(F.abs("change")).cast("int").alias("total_abs_change"),
        F.sum("change").cast("int").alias("net_change"))
    base = per.where(F.col("plan_key") == "").select("pool", F.col("breach").alias("base_breach"))
    scored = per.join(base, "pool")
    score = (F.lit(-5.0) * F.col("breach")
             + F.least(F.lit(1.0), F.col("throughput") / F.col("demand"))
             - F.lit(0.5) * F.greatest(F.lit(0.0), F.col("util") - 0.95)
             - F.lit(0.1) * F.col("mean_change")
             + F.lit(2.0) * F.greatest(F.lit(0.0), F.col("compliance") - 0.9)
             + F.when(F.col("breach") < F.col("base_breach") - 0.005, 1.0).otherwise(0.0)
             - F.when(F.col("max_median") > 0.8, 5.0).otherwise(0.0))
    return scored.withColumn("score", score)


def best_plans(scored: DataFrame) -> DataFrame:
    """The highest-scoring plan per pool (ties: fewer changes, then plan key)."""
    best = F.max_by(F.struct("plan_key", "total_abs_change", "net_change", "breach", "base_breach",
                             "util", "compliance", "throughput", "score"),
                    F.struct("score", -F.col("total_abs_change"), F.col("plan_key")))
    return scored.groupBy("pool").agg(best.alias("b")).select("pool", "b.*")
