"""Evaluation of logged breach predictions and volume forecasts against realised outcomes.

Predictions are labelled by joining the prediction log to the horizon targets
of the snapshot grid on (queue, tick).  The grid has one row per queue and
five-minute tick, so it is bounded by the span, not by the event volume; the
planner (with adaptive execution) decides whether to broadcast it.  All metrics
are grouped aggregates; rank metrics use bucketed running totals
(:mod:`queuepulse.operators.ranking`) so a hot queue is not sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, from_micros, micros
from queuepulse.operators.ranking import totals_below, unit_buckets

GROUP = ["queue_name", "horizon_hours"]
HORIZONS = (1, 2, 4)
EPS = 1e-12
# Gates a breach model must pass on held-out rows.
AUC_GATE, BRIER_GATE = 0.88, 0.12


def unique_predictions(log: DataFrame) -> DataFrame:
    """The prediction log once per ``prediction_id`` (repeats are exact copies)."""
    return log.dropDuplicates(["prediction_id"])


def label_predictions(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Predictions with ``p`` and the realised label ``y`` of their horizon; unscored rows dropped.

    ``targets`` has ``queue_name, snapshot_time, breach_next_{h}h`` for each horizon.
    """
    t = targets.select("queue_name", F.col("snapshot_time").alias("predicted_at"),
                       *[f"breach_next_{h}h" for h in HORIZONS])
    y = F.lit(None).cast("int")
    for h in HORIZONS:
        y = F.when(F.col("horizon_hours") == h, F.col(f"breach_next_{h}h")).otherwise(y)
    p = F.col("breach_probability")
    return (predictions.join(t, ["queue_name", "predicted_at"])
            .withColumn("y", y.cast("int")).withColumn("p", p.cast("double"))
            .where(F.col("y").isNotNull() & F.col("p").isNotNull() & ~F.isnan("p"))
            .drop(*[f"breach_next_{h}h" for h in HORIZONS]))


def rank_metrics(scored: DataFrame, keys: list[str] | None = None, score: str = "p") -> DataFrame:
    """n_pos, n_neg, ROC AUC (ties count one half) and average precision per group.

    Rows are first counted per distinct score, then each distinct score gets
    the positive and negative counts below it.  AUC sums, over positives, the
    negatives below plus half the tied ones; average precision sums precision at
    each distinct threshold (rows at or above it) times the recall it adds.
    """
    keys = keys or GROUP
    counts = scored.groupBy(*keys, F.col(score).alias("s")).agg(
        F.sum("y").cast("long").alias("c1"), F.sum(F.lit(1) - F.col("y")).cast("long").alias("c0"))
    below = totals_below(counts, keys, "s", ["c1", "c0"], unit_buckets("s"))
    sizes = counts.groupBy(*keys).agg(F.sum("c1").alias("n_pos"), F.sum("c0").alias("n_neg"))
    tp = F.col("n_pos") - F.col("below_c1")
    fp = F.col("n_neg") - F.col("below_c0")
    parts = below.join(sizes, keys).groupBy(*keys).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.sum(F.col("c1") * (F.col("below_c0") + 0.5 * F.col("c0"))).alias("wins"),
        F.sum(F.when(F.col("c1") > 0, F.col("c1") * tp / (tp + fp))).alias("ap_sum"))
    n1, n0 = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    return parts.select(
        *keys, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
        F.when((n1 > 0) & (n0 > 0), F.col("wins") / (n1 * n0)).alias("auc"),
        F.when(n1 > 0, F.coalesce(F.col("ap_sum"), F.lit(0.0)) / n1).alias("average_precision"))


def probability_loss(scored: DataFrame, keys: list[str] | None = None, p: str = "p") -> DataFrame:
    """Rows, Brier score and log loss per group."""
    keys = keys or GROUP
    pc, y = F.col(p), F.col("y")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((pc - y) * (pc - y)).alias("brier"),
        F.avg(-(y * F.log(pc + EPS) + (1 - y) * F.log(1 - pc + EPS))).alias("log_loss"))


def confusion_at_threshold(scored: DataFrame, threshold: float = 0.7,
                           keys: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1 of ``p >= threshold`` alerts per group."""
    keys = keys or GROUP
    hit = F.col("p") >= threshold
    pos = F.col("y") == 1

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    c = scored.groupBy(*keys).agg(n(hit & pos).alias("tp"), n(hit & ~pos).alias("fp"),
                                  n(~hit & ~pos).alias("tn"), n(~hit & pos).alias("fn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select("*", prec.alias("precision"), rec.alias("recall"))
    return out.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))


def calibration_bin(p) -> F.Column:
    """Bin 0..9 of a probability with edges ``i * 0.1``; the last bin also holds 1."""
    p = F.col(p) if isinstance(p, str) else p
    b = F.lit(0)
    for i in range(1, 10):
        b = b + F.when(p >= F.lit(i * 0.1), 1).otherwise(0)
    return b


def calibration_error(scored: DataFrame, keys: list[str] | None = None, p: str = "p") -> DataFrame:
    """n, expected (ECE) and maximum (MCE) calibration error over ten probability bins."""
    keys = keys or GROUP
    bins = scored.groupBy(*keys, calibration_bin(p).alias("bin")).agg(
        F.count(F.lit(1)).alias("c"), F.avg("y").alias("my"), F.avg(p).alias("mp"))
    gap = F.abs(F.col("my") - F.col("mp"))
    return bins.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("n"),
        (F.sum(F.col("c") * gap) / F.sum("c")).alias("ece"),
        F.max(gap).alias("mce"))


def calibration_report(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Brier, ECE and MCE of raw and calibrated probabilities over rows that have both."""
    keys = keys or GROUP
    both = scored.where(F.col("breach_probability_calibrated").isNotNull()).withColumn(
        "pc", F.col("breach_probability_calibrated").cast("double"))
    raw = probability_loss(both, keys).select(*keys, "n", F.col("brier").alias("brier_raw"))
    cal = probability_loss(both, keys, "pc").select(*keys, F.col("brier").alias("brier_cal"))
    e_raw = calibration_error(both, keys).select(*keys, F.col("ece").alias("ece_raw"),
                                                 F.col("mce").alias("mce_raw"))
    e_cal = calibration_error(both, keys, "pc").select(*keys, F.col("ece").alias("ece_cal"),
                                                       F.col("mce").alias("mce_cal"))
    out = raw.join(e_raw, keys).join(cal, keys).join(e_cal, keys)
    return out.select(*keys, "n", "brier_raw", "ece_raw", "mce_raw", "brier_cal", "ece_cal",
                      "mce_cal", (F.col("brier_raw") - F.col("brier_cal")).alias("brier_improvement"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Per queue and horizon: n, AUC, Brier, log loss, AP, ECE and the pass gate; plus 'ALL' rows.

    An 'ALL' row per horizon holds unweighted means of the queue values (nulls
    skipped) and the total row count.
    """
    metrics = ["auc", "brier", "log_loss", "average_precision", "ece"]
    per = (probability_loss(scored).join(rank_metrics(scored), GROUP)
           .join(calibration_error(scored).select(*GROUP, "ece"), GROUP)
           .select(*GROUP, "n", *metrics))
    overall = per.groupBy("horizon_hours").agg(
        F.sum("n").cast("long").alias("n"), *[F.avg(m).alias(m) for m in metrics])
    rows = per.unionByName(overall.withColumn("queue_name", F.lit("ALL")))
    passes = F.coalesce((F.col("auc") >= AUC_GATE) & (F.col("brier") <= BRIER_GATE), F.lit(False))
    return rows.select("queue_name", F.col("horizon_hours").cast("int").alias("horizon_hours"),
                       "n", *metrics, passes.alias("passes"))


def realised_wip(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Volume forecasts with ``actual``: the snapshot WIP at ``predicted_at + horizon``."""
    snap = snapshots.select("queue_name", F.col("snapshot_time").alias("target_time"),
                            F.col("wip_count").cast("double").alias("actual"))
    target = from_micros(micros("predicted_at") + F.col("horizon_hours").cast("long")
                         * F.lit(MICROS_PER_HOUR))
    return (predictions.where(F.col("volume_forecast").isNotNull())
            .withColumn("target_time", target)
            .join(snap, ["queue_name", "target_time"]))


def _pinball(e, q: float):
    return F.greatest(F.lit(q) * e, F.lit(q - 1.0) * e)


def forecast_loss(realised: DataFrame) -> DataFrame:
    """MSE and 10% / 90% pinball losses of the forecast and its bounds per queue and horizon."""
    e = F.col("actual") - F.col("volume_forecast")
    lo = F.col("actual") - F.col("confidence_lower")
    hi = F.col("actual") - F.col("confidence_upper")
    out = realised.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(e * e).alias("mse"),
        F.avg(F.when(F.col("confidence_lower").isNotNull(), _pinball(lo, 0.1))).alias("pinball_10"),
        F.avg(F.when(F.col("confidence_upper").isNotNull(), _pinball(hi, 0.9))).alias("pinball_90"))
    return out.withColumn("combined", F.col("mse") + 0.3 * (F.col("pinball_10")
                                                            + F.col("pinball_90")))


def interval_coverage(realised: DataFrame, nominal: float = 0.8) -> DataFrame:
    """Share of realised WIP inside the logged bounds, its gap to ``nominal`` and the mean width."""
    rows = realised.where(F.col("confidence_lower").isNotNull()
                          & F.col("confidence_upper").isNotNull())
    inside = (F.col("confidence_lower") <= F.col("actual")) & (F.col("actual")
                                                              <= F.col("confidence_upper"))
    out = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
        F.avg(F.col("confidence_upper") - F.col("confidence_lower")).alias("mean_width"))
    return out.select(*GROUP, "n", "coverage", (F.col("coverage") - nominal).alias("gap"),
                      "mean_width", (F.col("coverage") >= nominal).alias("meets_nominal"))
