"""Breach classifiers that take volume forecasts as inputs, with calibrated scores.

A forecast that an earlier row could not have had would make the classifier look
better than it is.  So every day has forecast models of its own, fitted on targets
known when the day begins.  They are linear, which lets one pass over the table add
up what each day needs: the sums of the normal equations for the targets that
became known on it.  A day's models then solve the sums of all days up to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, ceil_div, floor_div, micros
from queuepulse.operators import evaluation as ev
from queuepulse.operators.breach_model import HORIZONS, MODEL_INPUTS
from queuepulse.operators.timeseries import HORIZON_STEPS
from queuepulse.session import cut_lineage

KEYS = ["queue_name", "snapshot_time"]
FORECAST_INPUTS = ["wip_count", "throughput_60m", "utilization_rate", "time_pressure", "complexity_backlog",
                   "wip_count_lag1", "wip_count_lag3", "wip_count_lag6", "wip_count_roll_mean_6", "wip_count_roll_mean_12",
                   "throughput_60m_roll_mean_12"]
WIDTH = len(FORECAST_INPUTS) + 3  # with a constant and the time of day
ROWS_PER_INPUT = 10  # that the first models need
RIDGE = 1e-6
DAY = 24 * MICROS_PER_HOUR
TREES = dict(maxDepth=5, maxIter=40, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=7)


def _inputs(table: DataFrame) -> DataFrame:
    angle = F.col("hour_of_day") * (np.pi / 12)
    return table.withColumn("_x", F.array(F.lit(1.0), F.sin(angle), F.cos(angle), *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FORECAST_INPUTS]))


def _day_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of squares and products of the inputs and the target, per day on which the target became known."""
    for batch in batches:
        x = batch.column(0).flatten().to_numpy().reshape(-1, WIDTH)
        y, day = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        rows = np.column_stack([x, y])
        days = np.unique(day)
        sums = [(rows[day == d].T @ rows[day == d]).ravel().tolist() for d in days]
        yield pa.RecordBatch.from_arrays([pa.array(days), pa.array(sums, pa.list_(pa.float64()))], ["day", "sums"])


def daily_forecast_models(table: DataFrame, horizon: int) -> DataFrame:
    """``day`` (since 1970) and the ``weights`` of the forecast for ``horizon`` hours that it may use.

    A day's model learns from targets known at its start.  Days without enough rows
    before them have no model.  Only sums reach the driver: one row per day.
    """
    known = ceil_div(micros("snapshot_time") + F.lit(horizon * MICROS_PER_HOUR), DAY)
    target = F.col(f"wip_target_{horizon}h").cast("double")
    rows = _inputs(table).where(target.isNotNull()).select("_x", target.alias("y"), known.cast("long").alias("day"))
    sums = rows.mapInArrow(_day_sums, "day long, sums array<double>").groupBy("day").agg(
        Summarizer.sum(array_to_vector("sums")).alias("sums"))
    span = table.agg(F.min(micros("snapshot_time")), F.max(micros("snapshot_time"))).first()
    by_day = {row.day: np.array(row.sums).reshape(WIDTH + 1, WIDTH + 1) for row in sums.collect()}
    total, models = np.zeros((WIDTH + 1, WIDTH + 1)), []
    for day in range(span[0] // DAY, span[1] // DAY + 1) if span[0] is not None else ():
        total = total + by_day.get(day, 0.0)
        if total[0, 0] >= ROWS_PER_INPUT * WIDTH:
            squares = total[:-1, :-1]
            ridge = np.diag(RIDGE * np.maximum(np.diag(squares), 1.0))
            models.append((day, np.linalg.solve(squares + ridge, total[:-1, -1]).tolist()))
    return table.sparkSession.createDataFrame(models, "day long, weights array<double>")


def with_forecasts(table: DataFrame, models: dict[int, DataFrame]) -> DataFrame:
    """``table`` with ``forecast_{h}h`` for every horizon; 0 on days without a model."""
    out = _inputs(table).withColumn("_day", floor_div(micros("snapshot_time"), DAY))
    for horizon, weights in models.items():
        renamed = weights.select(F.col("day").alias("_day"), "weights")
        value = F.aggregate(F.zip_with("_x", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        out = out.join(F.broadcast(renamed), "_day", "left").withColumn(  # one row per day
            f"forecast_{horizon}h", F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0)))).drop("weights")
    return out.drop("_x", "_day")


def _labelled(table: DataFrame, horizon: int) -> DataFrame:
    """Rows with ``label`` and ``whole``: whether the label's window ends inside the row's own split."""
    ahead = F.lead("split", HORIZON_STEPS[horizon]).over(Window.partitionBy("queue_name").orderBy("snapshot_time"))
    return table.withColumn("label", F.col(f"breach_next_{horizon}h").cast("double")).withColumn(
        "whole", F.coalesce(ahead == F.col("split"), F.lit(False)) & F.col("label").isNotNull())


def _share(rows: DataFrame) -> float | None:
    """The share of positive labels if all are alike (0 without rows), else None."""
    n, positive = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    return None if n and 0 < positive < n else float(bool(positive))


def fit_horizon(table: DataFrame, horizon: int, inputs: list[str], root: str) -> DataFrame:
    """Fit and save the classifier and the calibration of one horizon, and score the test rows.

    Rows that all have one label give that label as every score.  Without
    calibration rows the scores stay as they are.
    """
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(_labelled(table, horizon)).select(
        *KEYS, "split", "whole", "features", "label", F.col(f"forecast_{horizon}h").alias("wip_forecast"))
    train = rows.where((F.col("split") == "train") & F.col("whole"))
    constant = _share(train)
    if constant is None:
        model = GBTClassifier(**TREES).fit(train)
        model.write().overwrite().save(f"{root}/classifier/horizon={horizon}")
        rows = model.transform(rows.where("split != 'train'")).withColumn("p", vector_to_array("probability")[1])
    else:
        rows = rows.where("split != 'train'").withColumn("p", F.lit(constant))
    rows = cut_lineage(rows.select(*KEYS, "split", "whole", "label", "wip_forecast", "p"))
    scores = VectorAssembler(inputCols=["p"], outputCol="score")
    known = rows.where((F.col("split") == "calibration") & F.col("whole")).groupBy("p", "label").agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    test = rows.where("split = 'test'")
    if known.isEmpty():
        test = test.withColumn("calibrated", F.col("p"))
    else:
        curve = IsotonicRegression(featuresCol="score", weightCol="w", predictionCol="calibrated").fit(scores.transform(known))
        curve.write().overwrite().save(f"{root}/calibration/horizon={horizon}")
        test = curve.transform(scores.transform(test))
    return test.select(*KEYS, F.lit(horizon).alias("horizon_hours"), "wip_forecast", F.col("p").alias("breach_probability"),
                       F.col("calibrated").alias("breach_probability_calibrated"), F.col("label").cast("int").alias("label"))


def train_stack(table: DataFrame, root: str, horizons=HORIZONS) -> DataFrame:
    """Train forecasts, classifiers and calibrations on ``table``, save them under ``root`` and score the test rows.

    ``table`` has the training features, the targets of every horizon and
    ``split`` (train, calibration or test).  Forecasts of all horizons are inputs of
    every classifier, and missing inputs read as 0.
    """
    root = root.rstrip("/")
    models = {}
    for horizon in horizons:
        path = f"{root}/forecast/horizon={horizon}"
        daily_forecast_models(table, horizon).coalesce(1).write.mode("overwrite").parquet(path)
        models[horizon] = table.sparkSession.read.parquet(path)
    inputs = [*MODEL_INPUTS, *[f"forecast_{h}h" for h in horizons]]
    rows = cut_lineage(with_forecasts(table, models).fillna(0.0, subset=inputs))
    with ThreadPoolExecutor(len(horizons)) as pool:  # their stages are small: run side by side
        parts = list(pool.map(lambda h: fit_horizon(rows, h, inputs, root), horizons))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return scored


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Per horizon: AUC, and Brier score and calibration error before and after calibration."""
    known = scored.where("label is not null").select(
        "horizon_hours", F.col("label").alias("y"), F.col("breach_probability").alias("p"), "breach_probability_calibrated")
    keys = ["horizon_hours"]
    return ev.rank_metrics(known, keys).select("horizon_hours", "n_pos", "n_neg", "auc").join(
        ev.calibration_report(known, keys), keys)
