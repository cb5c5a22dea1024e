"""Short text recommendations and explanations, written with column expressions.

Texts are built per row with ``format_string`` and ``concat_ws`` over sorted
arrays, so they are produced where the data lives; only report-sized tables
(one row per queue or per scenario) are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Display names and units of the snapshot features used in explanations.
FEATURE_TEXT = {
    "wip_count": ("Work in progress", "cases"),
    "throughput_15m": ("Throughput (15 min)", "cases/hour"),
    "throughput_30m": ("Throughput (30 min)", "cases/hour"),
    "throughput_60m": ("Throughput (60 min)", "cases/hour"),
    "utilization_rate": ("Utilization", "percent"),
    "time_pressure": ("Deadline pressure", "percent"),
    "complexity_backlog": ("Complexity backlog", "weighted cases"),
    "sla_hours": ("SLA", "hours"),
    "hour_of_day": ("Hour of day", "clock"),
    "day_of_week": ("Day of week", "weekday"),
    "is_weekend": ("Weekend", "flag"),
}
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


DERIVED = r"^(.*?)(_lag(\d+)|_roll_(mean|std)_(\d+))?$"


def base_feature(feature: Column) -> Column:
    """The snapshot feature a lag or rolling feature is derived from."""
    return F.regexp_extract(feature, DERIVED, 1)


def formatted_value(feature: Column, value: Column) -> Column:
    """A feature value in the unit of its base feature: percent, cases, hours, clock time or weekday."""
    return F.when(value.isNotNull(), _formatted(base_feature(feature), value))


def _formatted(feature: Column, value: Column) -> Column:
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    pct = F.format_string("%.1f%%", value * 100)
    clock = F.format_string("%02d:00", value.cast("int"))
    weekday = F.element_at(days, F.pmod(value.cast("int"), F.lit(7)) + 1)
    out = F.format_string("%.2f", value)
    for name, (_, unit) in FEATURE_TEXT.items():
        if unit == "percent":
            text = pct
        elif unit == "clock":
            text = clock
        elif unit == "weekday":
            text = weekday
        elif unit == "flag":
            text = F.when(value >= 0.5, "yes").otherwise("no")
        elif unit == "hours":
            text = F.format_string("%.1f hours", value)
        else:
            text = F.format_string("%.1f " + unit, value)
        out = F.when(feature == name, text).otherwise(out)
    return out


def display_name(feature: Column) -> Column:
    """Readable name: the base feature's label plus the lag or rolling window it was taken over."""
    base = base_feature(feature)
    out = F.initcap(F.regexp_replace(base, "_", " "))
    for name, (label, _) in FEATURE_TEXT.items():
        out = F.when(base == name, F.lit(label)).otherwise(out)
    lag = F.regexp_extract(feature, DERIVED, 3)
    kind = F.regexp_extract(feature, DERIVED, 4)
    rows = F.regexp_extract(feature, DERIVED, 5)
    suffix = (F.when(lag != "", F.concat(F.lit(", "), lag, F.lit(" snapshots earlier")))
              .when(kind == "mean", F.concat(F.lit(", mean of last "), rows))
              .when(kind == "std", F.concat(F.lit(", deviation of last "), rows))
              .otherwise(F.lit("")))
    return F.concat(out, suffix)


def explanation(predictions: DataFrame, values: DataFrame, k: int = 3) -> DataFrame:
    """One sentence per prediction naming its ``k`` strongest drivers with their values.

    ``predictions`` has ``prediction_id, queue_name, predicted_at, horizon_hours,
    breach_probability, top`` (an array of ``struct(key, value)`` attributions);
    ``values`` has the snapshot features at ``(queue_name, predicted_at)``.
    Attributions are on the model's log-odds scale.
    """
    keys = ["queue_name", "snapshot_time", "breach_label"]
    feats = [c for c, t in values.dtypes if c not in keys and t in ("double", "float", "int", "bigint")]
    fmap = F.create_map(*[x for c in feats for x in (F.lit(c), F.col(c).cast("double"))])
    joined = predictions.join(values.select("queue_name", F.col("snapshot_time").alias("predicted_at"),
                                            fmap.alias("fv")),
                              ["queue_name", "predicted_at"], "left")
    drivers = F.transform(F.slice("top", 1, k), lambda e: F.format_string(
        "%s = %s (%s the log-odds by %.3f)",
        display_name(e["key"]),
        F.coalesce(formatted_value(e["key"], F.element_at(F.col("fv"), e["key"])), F.lit("n/a")),
        F.when(e["value"] > 0, "raises").otherwise("lowers"), F.abs(e["value"])))
    head = F.format_string("%s: %.1f%% breach risk within %d h", F.col("queue_name"),
                           F.col("breach_probability") * 100, F.col("horizon_hours"))
    text = F.when(F.size(drivers) > 0,
                  F.concat(head, F.lit(". Main drivers: "), F.concat_ws("; ", drivers), F.lit(".")))\
        .otherwise(F.concat(head, F.lit(". No attributions logged.")))
    return joined.select("prediction_id", "queue_name", "predicted_at", "horizon_hours",
                         text.alias("explanation"))


def risk_advice(tail: DataFrame) -> DataFrame:
    """Recommendations from the tail-risk summary: queues at risk, worst and best scenario."""
    at_risk = F.when(F.size("queues_at_risk") > 0, F.format_string(
        "Queues at risk under the baseline (90th percentile breach rate above 15%%): %s.",
        F.array_join("queues_at_risk", ", ")))
    worst = F.when(F.col("worst_scenario").isNotNull(), F.format_string(
        "Riskiest scenario: %s; worst-case breach rate %.1f%%.", F.col("worst_scenario"),
        F.col("worst_case_breach_rate") * 100))
    best = F.when(F.col("best_scenario").isNotNull() & (F.col("best_scenario") != "baseline"),
                  F.format_string("Least risky scenario: %s; consider adopting its changes.",
                                  F.col("best_scenario")))
    lines = F.filter(F.array(at_risk, worst, best), lambda x: x.isNotNull())
    return tail.select(F.posexplode(lines).alias("pos", "text")).select(
        F.lit("risk").alias("section"), (F.col("pos") + 1).cast("int").alias("position"), "text")


def staffing_advice(advice: DataFrame) -> DataFrame:
    """One line per queue: additions, then removals, then holds, largest change first."""
    kind = F.when(F.col("change") > 0, 0).when(F.col("change") < 0, 1).otherwise(2)
    text = (F.when(F.col("change") > 0, F.format_string("Add %d agent(s) to %s.", F.col("change"),
                                                         F.col("queue_name")))
            .when(F.col("change") < 0, F.format_string("Remove %d agent(s) from %s.",
                                                       F.abs(F.col("change")), F.col("queue_name")))
            .otherwise(F.format_string("Hold staffing on %s.", F.col("queue_name"))))
    # One row per queue: a global order over a queue-sized table.
    ordered = advice.select(kind.alias("k"), F.abs("change").alias("a"), "queue_name",
                            text.alias("text"))
    w = Window.orderBy("k", F.col("a").desc(), "queue_name")
    return ordered.select(F.lit("staffing").alias("section"),
                          F.row_number().over(w).cast("int").alias("position"), "text")
