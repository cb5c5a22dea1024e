"""Per-queue time-series features and training-set layout over snapshot rows.

All frames are row-based windows ``partitionBy(queue).orderBy(snapshot_time)``:
they equal clock offsets on the gap-free snapshot grid.  The grid holds one
row per queue and tick, so a queue's partition is bounded by the tick count,
not by the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.operators.features import FEATURE_COLUMNS

LAGGED_COLUMNS = ["wip_count", "throughput_60m", "utilization_rate", "time_pressure"]
SEQUENCE_COLUMNS = FEATURE_COLUMNS + ["wip_count_lag1", "throughput_60m_lag1",
                                      "utilization_rate_lag1"]
HORIZON_STEPS = {1: 12, 2: 24, 4: 48}


def _by_queue(key: str = "queue_name", order: str = "snapshot_time"):
    return Window.partitionBy(key).orderBy(order)


def training_features(snapshots: DataFrame, lags=(1, 3, 6)) -> DataFrame:
    """Add lags, rolling means and deviations, breach velocity and saturation index."""
    w = _by_queue()
    extra = []
    for c in LAGGED_COLUMNS:
        extra += [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for k in lags]
        extra += [
            F.avg(c).over(w.rowsBetween(-5, 0)).alias(f"{c}_roll_mean_6"),
            F.coalesce(F.stddev_samp(c).over(w.rowsBetween(-5, 0)), F.lit(0.0))
            .alias(f"{c}_roll_std_6"),
            F.avg(c).over(w.rowsBetween(-11, 0)).alias(f"{c}_roll_mean_12"),
        ]
    extra.append(F.coalesce(F.col("time_pressure") - F.lag("time_pressure", 1).over(w),
                            F.lit(0.0)).alias("breach_velocity"))
    tp = F.col("throughput_60m")
    extra.append((F.col("wip_count") / F.when(tp == 0, F.lit(1.0)).otherwise(tp))
                 .alias("saturation_index"))
    return snapshots.select("*", *extra)


def target_columns(steps: dict[int, int] | None = None) -> list[Column]:
    """Future WIP ``k`` rows ahead and whether any of the next ``k`` rows is labelled a breach."""
    steps = steps or HORIZON_STEPS
    w = _by_queue()
    cols = []
    for h, k in steps.items():
        cols.append(F.lead("wip_count", k).over(w).alias(f"wip_target_{h}h"))
    for h, k in steps.items():
        full = F.lead("snapshot_time", k).over(w).isNotNull()
        cols.append(F.when(full, F.max("breach_label").over(w.rowsBetween(1, k)))
                    .cast("int").alias(f"breach_next_{h}h"))
    return cols


def horizon_targets(snapshots: DataFrame, steps: dict[int, int] | None = None) -> DataFrame:
    """The :func:`target_columns` of every snapshot."""
    return snapshots.select("queue_name", "snapshot_time", *target_columns(steps))


def sequences(training: DataFrame, length: int = 12,
              columns: list[str] | None = None) -> DataFrame:
    """Windows of the ``length`` previous complete rows per queue, oldest first."""
    columns = columns or SEQUENCE_COLUMNS
    complete = training.dropna(subset=columns)
    w = _by_queue()
    seq = F.collect_list(F.array(*[F.col(c).cast("double") for c in columns])).over(
        w.rowsBetween(-length, -1))
    return (complete.select("queue_name", "snapshot_time", seq.alias("seq"), "breach_label")
            .where(F.size("seq") == length))


def temporal_split(rows: DataFrame, cuts=(0.70, 0.85)) -> DataFrame:
    """train / calibration / test by position in time within each queue."""
    w = _by_queue()
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("queue_name"))
    labelled = rows.where(F.col("breach_label").isNotNull())
    return (labelled.select("queue_name", "snapshot_time", pos.alias("pos"), n.alias("n"))
            .select("queue_name", "snapshot_time",
                    F.when(F.col("pos") < F.floor(F.col("n") * cuts[0]), "train")
                    .when(F.col("pos") < F.floor(F.col("n") * cuts[1]), "calibration")
                    .otherwise("test").alias("split")))


def walk_forward_folds(rows: DataFrame, k: int = 5, key: str = "queue_name",
                       order: str = "snapshot_time") -> DataFrame:
    """Expanding folds: fold ``i`` validates ``m`` rows from ``n - (k - i) * m`` and trains before.

    Each row is expanded only into the folds that use it, so the output grows
    with rows times folds, never with pairs of rows.
    """
    w = Window.partitionBy(key).orderBy(order)
    numbered = rows.select(key, order, (F.row_number().over(w) - 1).alias("r"),
                           F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"))
    m = F.floor(F.col("n") / (k + 1))
    start = F.col("n") - (F.lit(k) - F.col("fold")) * m
    return (numbered.where(m > 0)
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
            .where(F.col("r") < start + m)
            .select(key, F.col("fold").cast("int").alias("fold"), order,
                    F.when(F.col("r") < start, "train").otherwise("validate").alias("role")))


def label_profile(rows: DataFrame) -> DataFrame:
    """Rows, queues, positives, breach rate and class weight per queue and overall."""
    labelled = rows.where(F.col("breach_label").isNotNull())
    prof = (labelled.rollup("queue_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("queue_name").alias("queues"),
                 F.sum(F.when(F.col("breach_label") == 1, 1).otherwise(0)).cast("long")
                 .alias("positives"),
                 F.grouping("queue_name").alias("g")))
    return prof.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("queue_name")).alias("queue_name"),
        "rows", "queues", "positives",
        (F.col("positives") / F.col("rows")).alias("breach_rate"),
        ((F.col("rows") - F.col("positives")) / F.greatest(F.lit(1), F.col("positives")))
        .cast("double").alias("class_weight"))


def training_rows(rows: DataFrame, queues: list[str] | None = None,
                  min_rows: int = 200) -> DataFrame:
    """Labelled rows of the chosen queues, dropping queues with fewer than ``min_rows``."""
    kept = rows.where(F.col("breach_label").isNotNull())
    if queues is not None:
        kept = kept.where(F.col("queue_name").isin(list(queues)))
    n = F.count(F.lit(1)).over(Window.partitionBy("queue_name"))
    return (kept.select("queue_name", "snapshot_time", "breach_label", n.alias("n"))
            .where(F.col("n") >= min_rows).drop("n"))
