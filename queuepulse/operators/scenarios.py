"""What-if scenarios over the queue configuration and over recorded cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, floor_div, from_micros, micros
from queuepulse.operators.cases import PERIOD_HOURS, period_kpis, serve
from queuepulse.operators.partitioning import index_within, position_in_order
from queuepulse.sources.tables import small_side

BASE_HIGH_SHARE = 0.25
# Split of the non-HIGH share between LOW and MEDIUM complexity.
LOW_SPLIT, MEDIUM_SPLIT = 0.533, 0.467
# Complexity weights used to scale service times: LOW, MEDIUM, HIGH.
WEIGHT_LOW, WEIGHT_MEDIUM, WEIGHT_HIGH = 0.7, 1.0, 1.8


def apply_scenarios(queues: DataFrame, changes: DataFrame, scenario_names: list[str],
                    baseline: str = "baseline") -> DataFrame:
    """Queue parameters per scenario after its ordered changes.

    ``scenario_names`` lists the scenarios (from the small change table).  The
    scenario-by-queue grid is built by exploding that list on the queue rows; each
    row folds its scenario's sorted change list with ``aggregate``.
    """
    names = sorted(set(scenario_names) | {baseline})
    ordered = (changes.groupBy("scenario_name")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "ordinal", "queue_name", "parameter", "change_mode", "value"))).alias("steps")))
    grid = queues.select("queue_name", "default_agents", "arrival_rate", "sla_hours",
                         F.explode(F.array(*[F.lit(n) for n in names])).alias("scenario_name"))
    grid = grid.join(small_side(ordered), "scenario_name", "left")

    start = F.struct(F.col("default_agents").cast("double").alias("agents"),
                     F.col("arrival_rate").cast("double").alias("rate"),
                     F.col("sla_hours").cast("double").alias("sla"),
                     F.lit(BASE_HIGH_SHARE).alias("high"))
    q = F.col("queue_name")

    def step(acc, ch):
        hits = (ch["queue_name"] == "ALL") | (ch["queue_name"] == q)

        def moved(cur):
            return (F.when(ch["change_mode"] == "absolute", ch["value"])
                    .when(ch["change_mode"] == "delta", cur + ch["value"])
                    .when(ch["change_mode"] == "multiplier", cur * ch["value"])
                    .otherwise(cur))

        p = ch["parameter"]
        return F.struct(
            F.when(hits & (p == "agents"), F.bround(moved(acc["agents"]), 0))
            .otherwise(acc["agents"]).alias("agents"),
            F.when(hits & (p == "arrival_rate"), moved(acc["rate"])).otherwise(acc["rate"])
            .alias("rate"),
            F.when(hits & (p == "sla_hours"), moved(acc["sla"])).otherwise(acc["sla"]).alias("sla"),
            F.when(hits & (p == "high_share"), ch["value"]).otherwise(acc["high"]).alias("high"),
        )

    final = F.aggregate(F.coalesce("steps", F.array().cast(
        "array<struct<ordinal:int,queue_name:string,parameter:string,change_mode:string,"
        "value:double>>")), start, step)
    out = grid.select("scenario_name", "queue_name", final.alias("f"))
    high = F.col("f.high")
    return out.select(
        "scenario_name", "queue_name",
        F.greatest(F.lit(1.0), F.col("f.agents")).cast("int").alias("agents"),
        F.greatest(F.lit(0.1), F.col("f.rate")).alias("arrival_rate"),
        F.greatest(F.lit(0.5), F.col("f.sla")).alias("sla_hours"),
        high.alias("high_share"),
        ((F.lit(1.0) - high) * LOW_SPLIT).alias("low_share"),
        ((F.lit(1.0) - high) * MEDIUM_SPLIT).alias("medium_share"))


def mean_weight(high, low, medium):
    return high * WEIGHT_HIGH + low * WEIGHT_LOW + medium * WEIGHT_MEDIUM


def _scenario_ratios(params: DataFrame, queues: DataFrame, baseline: str) -> DataFrame:
    """Per scenario and queue: arrivals (``r``) and service times (``svc_ratio``) against the base, and the deadline."""
    base_w = mean_weight(F.lit(BASE_HIGH_SHARE), F.lit((1 - BASE_HIGH_SHARE) * LOW_SPLIT),
                         F.lit((1 - BASE_HIGH_SHARE) * MEDIUM_SPLIT))
    return (params.join(small_side(queues.select("queue_name",
                                                 F.col("arrival_rate").alias("base_rate"))),
                        "queue_name")
            .select("scenario_name", "queue_name", "sla_hours", "agents",
                    (F.col("arrival_rate") / F.col("base_rate")).alias("r"),
                    (mean_weight(F.col("high_share"), F.col("low_share"), F.col("medium_share"))
                     / base_w).alias("svc_ratio"),
                    (F.col("scenario_name") == baseline).alias("is_base")))


def scenario_cases(cases: DataFrame, params: DataFrame, queues: DataFrame,
                   baseline: str = "baseline") -> DataFrame:
    """Recorded cases restated per scenario: volume, deadlines and service times.

    Volume: each queue keeps ``round(n * r)`` cases, ``r`` the ratio of scenario to
    base arrival rate.  Cases are numbered in a seed-free hash order; case ``i``
    gets the copies ``j`` with ``i + j * n < target``, so counts are exact and a
    thinned scenario keeps a hash-chosen subset.  Numbering is salted so a hot
    queue is spread over many tasks.
    """
    conf = _scenario_ratios(params, queues, baseline)
    numbered = index_within(cases.select("queue_name", "case_id", "arrival_time",
                                         "service_hours"), ["queue_name"], ["case_id"])
    joined = numbered.join(small_side(conf), "queue_name")
    target = F.when(F.col("is_base"), F.col("n")).otherwise(F.round(F.col("n") * F.col("r")))
    copies = F.when(F.col("idx") < target,
                    F.ceil((target - F.col("idx")) / F.col("n"))).otherwise(F.lit(0))
    rows = joined.withColumn("copies", copies.cast("int")).where(F.col("copies") > 0)
    return rows.select(
        "scenario_name", "queue_name", "case_id",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        "arrival_time",
        from_micros(micros("arrival_time")
                    + F.round(F.col("sla_hours") * F.lit(float(MICROS_PER_HOUR))).cast("long"))
        .alias("sla_deadline"),
        F.when(F.col("is_base"), F.col("service_hours"))
        .otherwise(F.col("service_hours") * F.col("svc_ratio")).alias("service_hours"))


RATE_STEPS = 10_000


def repeated_evenly(cases: DataFrame, params: DataFrame, queues: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Recorded cases as each scenario would see them, repeated or left out evenly over time.

    A queue's cases are numbered by arrival.  Case ``i`` occurs as often as the
    whole part of ``i`` times the scenario's rate grows at it, so every stretch of
    time keeps its share of the volume.  Deadlines and service times change too.
    """
    day = floor_div(micros("arrival_time"), 24 * MICROS_PER_HOUR)
    numbered = position_in_order(cases.where("service_hours >= 0").select(
        "queue_name", "case_id", "arrival_time", "service_hours"), ["queue_name"], ["arrival_time", "case_id"], day)
    rows = numbered.join(small_side(_scenario_ratios(params, queues, baseline)), "queue_name")
    rate = F.round(RATE_STEPS * F.col("r")).cast("long")
    until = lambda i: floor_div(i * rate + RATE_STEPS // 2, RATE_STEPS)
    rows = rows.withColumn("copies", (until(F.col("pos") + 1) - until(F.col("pos"))).cast("int")).where("copies > 0")
    deadline = micros("arrival_time") + F.round(F.col("sla_hours") * F.lit(float(MICROS_PER_HOUR))).cast("long")
    return rows.select(
        "scenario_name", "queue_name", "case_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "agents",
        "arrival_time", from_micros(deadline).alias("sla_deadline"),
        F.when(F.col("is_base"), F.col("service_hours")).otherwise(F.col("service_hours") * F.col("svc_ratio")).alias("service_hours"))


def replay_scenarios(cases: DataFrame, params: DataFrame, queues: DataFrame, period_hours: int = PERIOD_HOURS,
                     baseline: str = "baseline") -> DataFrame:
    """KPIs per scenario, queue and period of arrival, from a first come, first served replay of its cases."""
    keys, hour = ["scenario_name", "queue_name"], F.lit(float(MICROS_PER_HOUR))
    rows = repeated_evenly(cases, params, queues, baseline).withColumns({
        "a_us": micros("arrival_time"), "svc_us": F.col("service_hours") * hour,
        "period": floor_div(micros("arrival_time"), period_hours * MICROS_PER_HOUR)})
    served = serve(rows, [*keys, "period"], ["a_us", "case_id", "copy"]).withColumns({
        "start_time": from_micros(F.bround("start_us").cast("long")), "complete_time": from_micros(F.bround("finish_us").cast("long")),
        "wait_hours": (F.col("start_us") - F.col("a_us")) / hour})
    served = served.withColumn("late", F.col("complete_time") > F.col("sla_deadline"))
    return period_kpis(served, params.withColumnRenamed("agents", "default_agents"), period_hours, tuple(keys))


def as_runs(kpis: DataFrame, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Replayed KPIs in the form of scenario runs: a scenario's period is one run of it."""
    return kpis.select(
        F.xxhash64("scenario_name", "period_start").alias("run_id"), "scenario_name", "queue_name",
        F.lit(float(period_hours)).alias("sim_horizon_hours"), "total_arrivals", "total_completed", "total_breached", "peak_wip",
        "breach_rate", "avg_wait_time_hours", "p95_wait_time_hours", "utilization", "sla_compliance_rate", "throughput_per_hour")


def staffing_moves(queues: DataFrame, budget: int = 3, max_step: int = 2) -> DataFrame:
    """Every valid plan of per-queue agent changes within an absolute change budget.

    A plan is a set of non-zero moves on distinct queues, built in queue-name
    order: each partial plan explodes only the allowed later moves that still fit
    the budget, so rows are generated per plan, never per pair of rows.
    """
    w = Window.orderBy("queue_name")
    moves = (queues.select("queue_name", "default_agents", "min_agents", "max_agents")
             .select("queue_name", F.explode(F.sequence(F.lit(-max_step), F.lit(max_step)))
                     .alias("c"), "default_agents", "min_agents", "max_agents")
             .where((F.col("c") != 0)
                    & (F.col("default_agents") + F.col("c")).between(F.col("min_agents"),
                                                                      F.col("max_agents")))
             .select("queue_name", "c"))
    ranked = moves.select("queue_name", "c", F.dense_rank().over(w).alias("i"))
    catalogue = ranked.agg(F.collect_list(F.struct("i", "queue_name", "c")).alias("all"))
    plans = catalogue.select(F.array().cast("array<struct<i:int,queue_name:string,c:int>>")
                             .alias("plan"), "all")
    frontier = plans
    for _ in range(budget):
        last_i = F.coalesce(F.try_element_at("plan", F.lit(-1))["i"], F.lit(0))
        used = F.aggregate("plan", F.lit(0), lambda acc, m: acc + F.abs(m["c"]))
        ext = frontier.select(
            "all", "plan",
            F.explode(F.filter("all", lambda m: (m["i"] > last_i)
                               & (F.abs(m["c"]) + used <= budget))).alias("m"))
        frontier = ext.select(F.concat("plan", F.array("m")).alias("plan"), "all")
        plans = plans.unionByName(frontier)
    return plans.select(
        F.array_join(F.transform("plan", lambda m: F.concat(m["queue_name"], F.lit("="),
                                                            m["c"].cast("string"))), ";")
        .alias("plan_key"),
        F.aggregate("plan", F.lit(0), lambda acc, m: acc + F.abs(m["c"])).cast("int")
        .alias("total_abs_change"),
        F.aggregate("plan", F.lit(0), lambda acc, m: acc + m["c"]).cast("int")
        .alias("net_change"))
