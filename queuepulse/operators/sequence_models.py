"""Models over windows of the previous twelve snapshots: volume forecasts, reconstruction
anomaly scores, anomaly flags and label-free embeddings.

Windows are flattened to one vector per row (12 snapshots by 14 values).  Fits
are Spark ML estimators over the whole table (a distributed Gramian for PCA,
distributed normal equations for the regressions); standardisation uses
statistics from one aggregate, applied with array expressions.  The principal
directions are orthonormal, so a window's reconstruction error is its squared
norm minus the squared norm of its projection, with no reconstruction step.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import micros
from queuepulse.operators import timeseries
from queuepulse.operators.partitioning import position_in_order
from queuepulse.operators.selection import exact_quantiles
from queuepulse.session import cut_lineage

COMPONENTS = 16
TRAIN_SHARE = 0.8


def flattened(training: DataFrame, length: int = 12,
              columns: list[str] | None = None) -> DataFrame:
    """Windows of the previous ``length`` complete rows per queue as one flat array ``x``.

    The same windows as :func:`queuepulse.operators.timeseries.sequences`
    (oldest row first, columns in order), built from lag columns so no row
    buffers the window as nested arrays.
    """
    columns = columns or timeseries.SEQUENCE_COLUMNS
    complete = training.dropna(subset=columns)
    w = Window.partitionBy("queue_name").orderBy("snapshot_time")
    lags = [F.lag(F.col(c).cast("double"), k).over(w) for k in range(length, 0, -1) for c in columns]
    x = F.array(*lags)
    return (complete.select("queue_name", "snapshot_time", "breach_label", x.alias("x"))
            .where(F.col("x")[0].isNotNull()))


def standardiser(fit_rows: DataFrame, width: int) -> tuple[list[float], list[float]]:
    """Per-position mean and population deviation (1 where it is 0) of the fit rows' ``x``."""
    summary = fit_rows.select(Summarizer.metrics("mean", "variance", "count").summary(
        array_to_vector("x")).alias("s")).first()["s"]
    n = summary["count"]
    mean = list(summary["mean"])
    var = list(summary["variance"])
    scale = [((v * (n - 1) / n) ** 0.5 if n > 1 else 0.0) for v in var]
    return mean, [s if s > 0 else 1.0 for s in scale]


def standardised(df: DataFrame, mean: list[float], scale: list[float]) -> DataFrame:
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v)) for v in scale])
    z = F.transform("x", lambda v, i: (v - F.element_at(m, i + 1)) / F.element_at(s, i + 1))
    return df.withColumn("z", z)


def reconstruction_scores(sequences: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Mean squared residual of each window after projection on the top ``k`` directions of breach-free windows."""
    flat = flattened(sequences).persist(StorageLevel.DISK_ONLY)
    fit = flat.where(F.col("breach_label") == 0)
    mean, scale = standardiser(fit, 0)
    z = standardised(flat, mean, scale).withColumn("zv", array_to_vector("z"))
    model = PCA(k=k, inputCol="zv", outputCol="pc").fit(z.where(F.col("breach_label") == 0))
    proj = model.transform(z)
    sq = F.aggregate("z", F.lit(0.0), lambda acc, v: acc + v * v)
    psq = F.aggregate(vector_to_array("pc"), F.lit(0.0), lambda acc, v: acc + v * v)
    width = F.size("z").cast("double")
    out = proj.select("queue_name", "snapshot_time", "breach_label",
                      F.greatest(F.lit(0.0), (sq - psq) / width).alias("score"))
    return out


def flag_anomalies(scores: DataFrame, pct: float = 0.95) -> DataFrame:
    """Ratio to the ``pct`` percentile of breach-free scores, anomaly flag and severity."""
    one = scores.sparkSession.createDataFrame([(0, pct)], "all int, level double")
    usual = scores.where(F.col("breach_label") == 0).select(F.lit(0).alias("all"), "score")
    thr = exact_quantiles(usual, ["all"], F.col("score"), one).agg(F.max("quantile").alias("threshold"))
    rows = scores.crossJoin(F.broadcast(thr))
    ratio = F.col("score") / F.col("threshold")
    return rows.select(
        "queue_name", "snapshot_time", ratio.alias("ratio"),
        (F.col("score") > F.col("threshold")).alias("is_anomaly"),
        F.when(ratio < 1, "normal").when(ratio < 1.5, "low").when(ratio < 2.5, "medium")
        .otherwise("high").alias("severity"))


def embeddings(sequences: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """A ``k``-value vector per window from principal directions fitted on all windows, no labels."""
    flat = flattened(sequences).persist(StorageLevel.DISK_ONLY)
    mean, scale = standardiser(flat, 0)
    z = standardised(flat, mean, scale).withColumn("zv", array_to_vector("z"))
    model = PCA(k=k, inputCol="zv", outputCol="pc").fit(z)
    return model.transform(z).select("queue_name", "snapshot_time",
                                     vector_to_array("pc").alias("embedding"))


def forecast_volume(sequences: DataFrame, targets: DataFrame, horizons=(1, 2, 4)) -> DataFrame:
    """WIP forecasts per horizon from a linear model on the flattened window.

    Each horizon's model is fitted on every queue's first 80% of windows in
    time order (rows with a known target) and applied to all windows.
    """
    keys = ["queue_name", "snapshot_time"]
    day = F.floor(micros("snapshot_time") / F.lit(86_400_000_000))
    flat = flattened(sequences)
    # Positions and targets are found on narrow rows; the windows join them once.
    narrow = position_in_order(flat.select(*keys).join(targets, keys), ["queue_name"], ["snapshot_time"], day)
    rows = cut_lineage(flat.join(narrow.withColumn("train", F.col("pos") < F.floor(F.col("n") * TRAIN_SHARE)), keys)
                       .withColumn("features", array_to_vector("x")).drop("x", "pos", "n"))
    out = rows
    for h in horizons:
        label = f"wip_target_{h}h"
        model = LinearRegression(featuresCol="features", labelCol=label, regParam=1e-6,
                                 predictionCol=f"forecast_{h}h").fit(rows.where(F.col("train") & F.col(label).isNotNull()))
        out = model.transform(out)
    return out.select(*keys, *[F.greatest(F.lit(0.0), F.col(f"forecast_{h}h")).alias(f"forecast_{h}h")
                               for h in horizons])


# The most that a step takes over from the one before it, and the share of columns hidden in a view.
MAX_BLEND, HIDDEN_SHARE = 0.4, 0.2


def augment_views(windows: DataFrame, width: int, seed: int = 42) -> DataFrame:
    """Two different views of every window that keep its level and trend, and so its label.

    A view imitates late and missing measurements: every step takes over a part of
    the step before it (``blend``, drawn per view), and some columns (``hidden``)
    show only their mean over the window.  The second view blends the more, so two
    views of a window that moves differ.  All draws are hashes of the seed, the
    window's key and the view: they do not depend on partitions, and no Python runs.
    """
    draw = lambda *what: F.pmod(F.xxhash64(F.lit(seed), "queue_name", "snapshot_time", *what), F.lit(1 << 20)) / (1 << 20)
    steps = (F.size("x") / width).cast("int")
    value = lambda i, j: F.get("x", (i * width + j).cast("int"))
    columns, rows = F.sequence(F.lit(0), F.lit(width - 1)), F.sequence(F.lit(0), steps - 1)
    mean = F.transform(columns, lambda j: F.aggregate(rows, F.lit(0.0), lambda s, i: s + value(i, j)) / steps)
    views = (windows.select("queue_name", "snapshot_time", "x", mean.alias("mean"), F.explode(F.array(F.lit(0), F.lit(1))).alias("view"))
             .withColumn("blend", (F.col("view") + draw("view")) * (MAX_BLEND / 2))
             .withColumn("hidden", F.filter(columns, lambda j: draw("view", j) < HIDDEN_SHARE)))
    blended = lambda i, j: (1 - F.col("blend")) * value(i, j) + F.col("blend") * value(F.greatest(i - 1, F.lit(0)), j)
    seq = F.transform(rows, lambda i: F.transform(columns, lambda j: F.when(
        F.array_contains("hidden", j), F.get("mean", j)).otherwise(blended(i, j))))
    return views.select("queue_name", "snapshot_time", "view", "blend", "hidden", seq.alias("seq"))
