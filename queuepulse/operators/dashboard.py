"""Dashboard tables over queue state snapshots, predictions and alerts.

Per-state classifications are column expressions.  "Latest" lookups are
grouped ``max_by`` aggregates (map-side partial), "last n" lookups are
``row_number() <= n`` filters, which Spark plans as a window group limit that
keeps at most ``n`` rows per queue before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import (
    MICROS_PER_HOUR, alert_level, floor_div, micros, queue_status, round_to, stress_level,
    stress_value,
)
from queuepulse.operators.partitioning import previous_in_order

STATE_ORDER = ["observed_at", "state_id"]
# Divisors that scale a state's eight measures to the unit interval, in vector order.
SCALE = [("wip", 60.0), ("utilization", 1.0), ("breach_rate", 1.0), ("avg_wait_hours", 8.0),
         ("arrivals_per_hour", 25.0), ("agents", 15.0), ("sla_hours", 48.0), ("throughput", 25.0)]
TREND_STEP = 0.01
ADD_ABOVE_BREACH, REMOVE_BELOW_UTIL = 0.15, 0.5


def with_status(states: DataFrame) -> DataFrame:
    return states.withColumn("status", queue_status("breach_rate"))


def with_stress(states: DataFrame) -> DataFrame:
    score = stress_value("breach_rate", "utilization", "avg_wait_hours")
    return states.withColumn("score", score).withColumn("level", stress_level("score"))


def scaled_vector(states: DataFrame) -> Column:
    """The eight scaled measures of a state, each clipped to [0, 1]."""
    return F.array(*[F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(c).cast("double") / d))
                     for c, d in SCALE])


def trend_label(delta: Column) -> Column:
    return (F.when(delta < -TREND_STEP, "improving").when(delta > TREND_STEP, "degrading")
            .otherwise("stable"))


def with_trend(states: DataFrame) -> DataFrame:
    """``trend`` of each state against the queue's previous state (stable on the first)."""
    hour = floor_div(micros("observed_at"), MICROS_PER_HOUR)
    prev = previous_in_order(states, ["queue_name"], STATE_ORDER, ["breach_rate"], hour)
    return prev.withColumn("trend", trend_label(F.col("breach_rate") - F.col("prev_breach_rate")))


def latest_states(states: DataFrame) -> DataFrame:
    """The newest state per queue: greatest observed_at, ties by greatest state_id."""
    cols = [c for c in states.columns if c != "queue_name"]
    best = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in STATE_ORDER]))
    return states.groupBy("queue_name").agg(best.alias("s")).select("queue_name", "s.*")


def last_n(states: DataFrame, n: int) -> DataFrame:
    """The last ``n`` states per queue with ``pos`` 1 for the newest."""
    w = Window.partitionBy("queue_name").orderBy(*[F.col(c).desc() for c in STATE_ORDER])
    return states.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)


def state_summary(states: DataFrame, last: int = 5) -> DataFrame:
    recent = last_n(states, last)
    return recent.groupBy("queue_name").agg(
        F.count(F.lit(1)).cast("long").alias("states"),
        F.avg("breach_rate").alias("breach_rate"), F.avg("utilization").alias("utilization"),
        F.avg("avg_wait_hours").alias("avg_wait_hours"), F.avg("throughput").alias("throughput"),
        F.floor(F.avg("wip")).cast("long").alias("wip"))


def staffing_rule(latest: DataFrame) -> DataFrame:
    """+1 agent when the breach rate is high, -1 when utilization is low, else hold."""
    change = (F.when(F.col("breach_rate") > ADD_ABOVE_BREACH, 1)
              .when(F.col("utilization") < REMOVE_BELOW_UTIL, -1).otherwise(0))
    action = F.when(F.col("change") > 0, "add").when(F.col("change") < 0, "remove") \
        .otherwise("hold")
    out = latest.withColumn("change", change.cast("int")).withColumn("action", action)
    # ``latest`` has one row per queue: the frame-wide flag is over a queue-sized frame.
    anyone = F.max((F.col("change") != 0).cast("int")).over(Window.partitionBy())
    return out.withColumn("overall", F.when(anyone == 1, "action_required").otherwise("optimal"))


def breach_reduction(advice: DataFrame) -> DataFrame:
    """Estimated overall breach reduction from the rule-based changes, clipped to [-1, 1]."""
    gain = F.when(F.col("change") > 0, F.lit(0.3) * F.col("change") * F.col("utilization")
                  * F.col("breach_rate")).otherwise(0.0)
    cost = F.when((F.col("change") < 0) & (F.col("utilization") > 0.8),
                  F.lit(0.05) * F.abs(F.col("change"))).otherwise(0.0)
    total = F.coalesce(F.sum(gain - cost), F.lit(0.0))
    return advice.agg(round_to(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), total)), 3)
                      .alias("estimate"))


def top_entries(attributions: Column, k: int) -> Column:
    """The ``k`` map entries with the largest absolute value, ties by key, as ``struct(key, value)``."""
    entries = F.map_entries(F.coalesce(attributions, F.create_map().cast("map<string,double>")))

    def cmp(a, b):
        aa, ab = F.abs(a["value"]), F.abs(b["value"])
        return (F.when(aa > ab, -1).when(aa < ab, 1)
                .when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))

    return F.slice(F.array_sort(entries, cmp), 1, k)


def top_factors(predictions: DataFrame, k: int = 5) -> DataFrame:
    """Each prediction's strongest attributions with rank and direction; no shuffle."""
    top = predictions.select("prediction_id", F.posexplode(top_entries(F.col("shap_values"), k))
                             .alias("pos", "e"))
    return top.select("prediction_id", (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("e.key").alias("feature"), F.col("e.value").alias("attribution"),
                      F.when(F.col("e.value") > 0, "increases").otherwise("decreases")
                      .alias("direction"))


def feature_importance(predictions: DataFrame, k: int = 5) -> DataFrame:
    """Top features by mean absolute attribution per model version, with shares."""
    rows = predictions.where(F.col("shap_values").isNotNull())
    n = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"))
    sums = (rows.select("model_version", F.explode("shap_values").alias("feature", "value"))
            .groupBy("model_version", "feature").agg(F.sum(F.abs("value")).alias("s")))
    per = sums.join(n, "model_version").withColumn("mean_abs", F.col("s") / F.col("n"))
    version = Window.partitionBy("model_version")
    ranked = per.select(
        "model_version", "feature", "mean_abs",
        (F.col("mean_abs") / F.sum("mean_abs").over(version)).alias("share"),
        F.row_number().over(version.orderBy(F.col("mean_abs").desc(), "feature")).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "model_version", F.col("rank").cast("int").alias("rank"), "feature", "mean_abs", "share")


def breach_alerts(predictions: DataFrame) -> DataFrame:
    """Alerts for predictions at or above the medium level, with their three top factors."""
    p = F.col("breach_probability")
    usable = predictions.where(p.isNotNull() & ~F.isnan(p))
    level = alert_level(p)
    return usable.where(level != "LOW").select(
        "prediction_id", "queue_name", F.col("horizon_hours").cast("int").alias("horizon_hours"),
        level.alias("alert_level"), p.alias("breach_prob"), F.col("predicted_at").alias("triggered_at"),
        F.transform(top_entries(F.col("shap_values"), 3), lambda e: e["key"]).alias("top_factors"))


def latest_predictions(predictions: DataFrame, as_of_us: int, ttl_us: int) -> DataFrame:
    """Newest prediction per queue and horizon with ``as_of - ttl < predicted_at <= as_of``."""
    t = micros("predicted_at")
    live = predictions.where((t > F.lit(as_of_us - ttl_us)) & (t <= F.lit(as_of_us)))
    best = F.max_by(F.struct("prediction_id", "predicted_at", "breach_probability"),
                    F.struct("predicted_at", "prediction_id"))
    return (live.groupBy("queue_name", F.col("horizon_hours").cast("int").alias("horizon_hours"))
            .agg(best.alias("b")).select("queue_name", "horizon_hours", "b.*"))


def top_alerts(alerts: DataFrame, as_of_us: int, ttl_us: int, n: int = 20) -> DataFrame:
    """The first ``n`` active alerts by probability, newest, then id, ranked from 1."""
    t = micros("triggered_at")
    acked = F.col("is_acknowledged") & F.col("acknowledged_at").isNotNull() \
        & (micros("acknowledged_at") <= F.lit(as_of_us))
    active = alerts.where((t > F.lit(as_of_us - ttl_us)) & (t <= F.lit(as_of_us)) & ~acked)
    ordered = [F.col("breach_prob").desc(), F.col("triggered_at").desc(), F.col("alert_id")]
    # A top-n over a global order: planned as a take-ordered (per-partition top n, then merge).
    top = active.orderBy(*ordered).limit(n)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "alert_id", "queue_name",
                      "alert_level", "breach_prob", "triggered_at")


def operations_view(states: DataFrame, history: int = 20) -> DataFrame:
    """One row per queue from its latest state, with recent breach history and advice."""
    def pct(c):
        return round_to(F.col(c) * 100.0, 1)

    trended = with_trend(states)
    latest = latest_states(trended)
    recent = last_n(states.select("queue_name", "observed_at", "state_id", "breach_rate"), history)
    hist = recent.groupBy("queue_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("observed_at"), F.col("state_id"),
                                             F.col("breach_rate")))).alias("h"))
    advice = staffing_rule(latest.select("queue_name", "breach_rate", "utilization"))
    view = latest.join(hist, "queue_name").join(advice.select("queue_name", "action"),
                                                "queue_name")
    return view.select(
        "queue_name", "observed_at", "wip", "agents",
        pct("utilization").alias("utilization_pct"), pct("breach_rate").alias("breach_rate_pct"),
        pct("breach_prob_1h").alias("breach_prob_1h_pct"),
        pct("breach_prob_4h").alias("breach_prob_4h_pct"),
        "avg_wait_hours", "throughput", "sla_hours", "arrivals_per_hour",
        F.transform("h", lambda e: round_to(e["breach_rate"] * 100.0, 1)).alias("breach_history"),
        queue_status("breach_rate").alias("status"), "trend",
        stress_level(stress_value("breach_rate", "utilization", "avg_wait_hours"))
        .alias("stress_level"),
        "action")


def range_violations(predictions: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of predictions and states that break a value-range rule, with the sorted rule names."""
    def outside(c):
        return F.col(c).isNotNull() & (F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1))

    def rules(pairs):
        return F.array_sort(F.array_distinct(F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())))

    p = rules([
        ("prob_range", outside("breach_probability") | outside("breach_probability_calibrated")),
        ("horizon_value", ~F.col("horizon_hours").isin(1, 2, 4)),
        ("count_negative", F.col("volume_forecast") < 0),
    ])
    s = rules([
        ("count_negative", (F.col("wip") < 0) | (F.col("agents") < 0) | (F.col("throughput") < 0)
         | (F.col("arrivals_per_hour") < 0)),
        ("rate_range", outside("utilization") | outside("breach_rate") | outside("breach_prob_1h")
         | outside("breach_prob_4h")),
        ("sla_positive", F.col("sla_hours") <= 0),
    ])
    pred = predictions.select(F.lit("prediction_log").alias("source_table"),
                              F.col("prediction_id").cast("string").alias("row_id"),
                              p.alias("broken_rules"))
    st = states.select(F.lit("queue_states").alias("source_table"),
                       F.col("state_id").cast("string").alias("row_id"), s.alias("broken_rules"))
    return pred.unionByName(st).where(F.size("broken_rules") > 0)
