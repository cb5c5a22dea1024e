"""Jobs that fit and apply Spark ML models over snapshot windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuepulse.operators import sequence_models as sm
from queuepulse.operators import timeseries
from queuepulse.plans.common import snapshots


def _sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training table; the models flatten its twelve-row windows themselves."""
    return timeseries.training_features(snapshots(spark, folder))


def forecast_wip(spark: SparkSession, folder: str) -> DataFrame:
    """WIP one, two and four hours ahead from each queue's previous twelve snapshots."""
    snap = snapshots(spark, folder)
    seqs = timeseries.training_features(snap)
    targets = timeseries.horizon_targets(snap).select(
        "queue_name", "snapshot_time", "wip_target_1h", "wip_target_2h", "wip_target_4h")
    return sm.forecast_volume(seqs, targets)


def reconstruction_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """How poorly a principal-subspace model of breach-free windows reconstructs each window."""
    return sm.reconstruction_scores(_sequences(spark, folder)).select(
        "queue_name", "snapshot_time", "score")


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Windows scoring above the 95th percentile of breach-free windows, graded by ratio."""
    return sm.flag_anomalies(sm.reconstruction_scores(_sequences(spark, folder)))


def embed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A label-free 16-value vector per snapshot window for use as extra classifier input."""
    return sm.embeddings(_sequences(spark, folder))


def augment_sequences(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Two randomly transformed views of each snapshot window for contrastive pre-training."""
    windows = sm.flattened(_sequences(spark, folder))
    return sm.augment_views(windows, len(timeseries.SEQUENCE_COLUMNS), seed)
