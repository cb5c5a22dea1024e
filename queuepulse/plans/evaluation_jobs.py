"""Jobs that evaluate the prediction log against outcomes realised in the case history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuepulse.operators import evaluation as ev
from queuepulse.operators import timeseries
from queuepulse.plans.common import snapshots
from queuepulse.session import cut_lineage, output_path
from queuepulse.sources import tables


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log, once per prediction id."""
    return ev.unique_predictions(tables.prediction_log(spark, folder))


def scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions with their realised breach label at the predicted horizon.

    The labelled rows (one per usable prediction) are checkpointed, so metrics
    that read them several times do not rebuild the snapshot grid each time.
    """
    targets = timeseries.horizon_targets(snapshots(spark, folder))
    needed = predictions(spark, folder).select(
        "prediction_id", "queue_name", "predicted_at", "horizon_hours", "breach_probability", "breach_probability_calibrated")
    return cut_lineage(ev.label_predictions(needed, targets))


def roc_auc_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of logged breach scores per queue and horizon."""
    return ev.rank_metrics(scored_predictions(spark, folder)).select(
        *ev.GROUP, "n_pos", "n_neg", "auc")


def average_precision_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision of logged breach scores per queue and horizon."""
    return ev.rank_metrics(scored_predictions(spark, folder)).select(
        *ev.GROUP, "average_precision")


def probability_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score and log loss per queue and horizon."""
    return ev.probability_loss(scored_predictions(spark, folder))


def confusion_at_threshold(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Confusion counts, precision, recall and F1 at a probability threshold."""
    return ev.confusion_at_threshold(scored_predictions(spark, folder), threshold)


def calibration_error(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin expected and maximum calibration error per queue and horizon."""
    return ev.calibration_error(scored_predictions(spark, folder))


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against calibrated probabilities: Brier, ECE and MCE per queue and horizon."""
    return ev.calibration_report(scored_predictions(spark, folder))


def evaluate_prediction_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The evaluation report per queue and horizon plus overall rows, written as a table."""
    path = output_path(spark, "prediction_evaluation", out_dir)
    ev.evaluate(scored_predictions(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def realised_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Volume forecasts with the WIP realised at their target time."""
    return cut_lineage(ev.realised_wip(predictions(spark, folder), snapshots(spark, folder)))


def forecast_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Squared and quantile losses of volume forecasts per queue and horizon."""
    return ev.forecast_loss(realised_forecasts(spark, folder))


def interval_coverage(spark: SparkSession, folder: str, nominal: float = 0.8) -> DataFrame:
    """Coverage of logged forecast intervals per queue and horizon."""
    return ev.interval_coverage(realised_forecasts(spark, folder), nominal)
