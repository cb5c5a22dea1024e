"""Jobs over the five-minute feature snapshots."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, micros
from queuepulse.operators import graph, sampling, timeseries, upkeep
from queuepulse.operators.features import FEATURE_COLUMNS
from queuepulse.operators.stability import psi_report, unpivot_features
from queuepulse.plans.common import snapshots
from queuepulse.operators.publish import snapshot_messages
from queuepulse.operators.store import read_if_any, upsert_snapshots
from queuepulse.session import fresh_path, output_path
from queuepulse.sources import tables

FEATURE_SNAPSHOTS_SQL = (Path(__file__).with_name("feature_snapshots.sql")).read_text()


def build_feature_snapshots(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Per-queue five-minute snapshots with a present-time breach label, written as a table.

    The table is replaced on every run and read back, so later steps start from
    stored rows rather than from the event history's lineage.
    """
    path = output_path(spark, "feature_snapshots", out_dir)
    snapshots(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots plus lag, rolling, velocity and saturation features: the model training table."""
    return timeseries.training_features(snapshots(spark, folder))


def horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Future WIP and future breach targets at one, two and four hours per snapshot."""
    return timeseries.horizon_targets(snapshots(spark, folder))


def snapshot_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of the previous twelve complete snapshots per queue for sequence models."""
    return timeseries.sequences(timeseries.training_features(snapshots(spark, folder)))


def temporal_split(spark: SparkSession, folder: str, cuts=(0.70, 0.85)) -> DataFrame:
    """train / calibration / test assignment by position in time within each queue."""
    return timeseries.temporal_split(snapshots(spark, folder), cuts)


def walk_forward_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Expanding walk-forward folds over each queue's time-ordered snapshot rows."""
    return timeseries.walk_forward_folds(snapshots(spark, folder), k)


def label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Breach-label profile per queue and overall, with the training class weight."""
    return timeseries.label_profile(snapshots(spark, folder))


def label_difficulty(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Training snapshots graded easy, medium or hard from their breach labels alone.

    Written as a table; the number of rows per grade is written beside it as
    ``label_difficulty_counts``.
    """
    path = output_path(spark, "label_difficulty", out_dir)
    sampling.label_difficulty(snapshots(spark, folder)).write.mode("overwrite").parquet(path)
    graded = spark.read.parquet(path)
    graded.groupBy("difficulty").count().coalesce(1).write.mode("overwrite").parquet(f"{path}_counts")
    return graded


def training_rows(spark: SparkSession, folder: str, queues: list[str] | None = None,
                  min_rows: int = 200) -> DataFrame:
    """Labelled snapshot rows of the chosen queues that have enough rows to train on."""
    return timeseries.training_rows(snapshots(spark, folder), queues, min_rows)


def feature_drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of each snapshot feature per queue, earlier half of the span against the later half."""
    snap = snapshots(spark, folder)
    span = snap.agg(F.min(micros("snapshot_time")).alias("lo"),
                    F.max(micros("snapshot_time")).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame(
            [], "queue_name string, feature string, psi double, out_of_range bigint, level string")
    mid = (span["lo"] + span["hi"]) / 2.0
    side = F.when(micros("snapshot_time") < F.lit(mid), "expected").otherwise("actual")
    long = unpivot_features(snap.withColumn("side", side), ["queue_name", "side"],
                            FEATURE_COLUMNS)
    return psi_report(long, ["queue_name", "feature"])


def _queue_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the queue dimension (a fixed, small table)."""
    return [r[0] for r in tables.queues(spark, folder).select("queue_name").collect()]


def top_dependencies(spark: SparkSession, folder: str, lag: int = 12, k: int = 3) -> DataFrame:
    """For each queue, the queues whose WIP ``lag`` ticks later correlates most with its own."""
    scores = graph.lagged_correlations(snapshots(spark, folder), _queue_names(spark, folder), lag)
    return graph.top_k_edges(scores, k)


def neighbour_features(spark: SparkSession, folder: str, lag: int = 12, k: int = 3) -> DataFrame:
    """Attention-weighted features of dependent queues over one and two hops per snapshot."""
    snap = snapshots(spark, folder).persist()
    edges = graph.top_k_edges(graph.lagged_correlations(snap, _queue_names(spark, folder), lag), k)
    return graph.neighbour_features(snap, edges)


def publish_snapshot_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Snapshots encoded as JSON messages keyed by queue, written to the message sink."""
    messages = snapshot_messages(snapshots(spark, folder))
    path = output_path(spark, "snapshot_messages", out_dir)
    messages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_snapshot_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store snapshots idempotently in two overlapping runs: the earlier half of the ticks, then all."""
    root = root or fresh_path(spark, "snapshot-store")
    snap = build_feature_snapshots(spark, folder, fresh_path(spark, "snapshots"))
    queues = tables.queues(spark, folder)
    span = snap.agg(F.min(micros("snapshot_time")).alias("lo"),
                    F.max(micros("snapshot_time")).alias("hi")).first()
    if span["lo"] is not None:
        mid = span["lo"] + (span["hi"] - span["lo"]) // 2
        upsert_snapshots(snap.where(micros("snapshot_time") <= F.lit(mid)), queues, root)
    return upsert_snapshots(snap, queues, root)


def refresh_late_snapshots(spark: SparkSession, folder: str, root: str | None = None, late_hours: int = 96) -> DataFrame:
    """Snapshots that change when the events of the last ``late_hours`` of ingestion arrive.

    A table that ``root`` does not hold yet is first built from the rows ingested
    before that time; a later run goes on from where the last one stopped.
    """
    root = root or fresh_path(spark, "kept-snapshots")
    log, queues = tables.case_events(spark, folder), tables.queues(spark, folder)
    latest = log.agg(F.max(micros("event_time"))).first()[0]
    if latest is not None and read_if_any(spark, f"{root}/loads") is None:
        upkeep.refresh_snapshots(log.where(micros("ingested_at") < latest - late_hours * MICROS_PER_HOUR), queues, root)
    return upkeep.refresh_snapshots(log, queues, root)


# Reference SQL (DuckDB dialect) for the time-series layouts, over the snapshot statement.
_SNAP = f"snap AS ({FEATURE_SNAPSHOTS_SQL})"

HORIZON_TARGETS_SQL = f"""
WITH {_SNAP}
SELECT queue_name, snapshot_time,
       lead(wip_count, 12) OVER w AS wip_target_1h,
       lead(wip_count, 24) OVER w AS wip_target_2h,
       lead(wip_count, 48) OVER w AS wip_target_4h,
       CAST(CASE WHEN lead(snapshot_time, 12) OVER w IS NOT NULL THEN max(breach_label) OVER (
           PARTITION BY queue_name ORDER BY snapshot_time ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
           END AS INTEGER) AS breach_next_1h,
       CAST(CASE WHEN lead(snapshot_time, 24) OVER w IS NOT NULL THEN max(breach_label) OVER (
           PARTITION BY queue_name ORDER BY snapshot_time ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
           END AS INTEGER) AS breach_next_2h,
       CAST(CASE WHEN lead(snapshot_time, 48) OVER w IS NOT NULL THEN max(breach_label) OVER (
           PARTITION BY queue_name ORDER BY snapshot_time ROWS BETWEEN 1 FOLLOWING AND 48 FOLLOWING)
           END AS INTEGER) AS breach_next_4h
FROM snap WINDOW w AS (PARTITION BY queue_name ORDER BY snapshot_time)
"""

TEMPORAL_SPLIT_SQL = f"""
WITH {_SNAP},
n AS (
    SELECT queue_name, snapshot_time,
           row_number() OVER (PARTITION BY queue_name ORDER BY snapshot_time) - 1 AS pos,
           count(*) OVER (PARTITION BY queue_name) AS n
    FROM snap WHERE breach_label IS NOT NULL)
SELECT queue_name, snapshot_time,
       CASE WHEN pos < floor(n * 0.70) THEN 'train' WHEN pos < floor(n * 0.85) THEN 'calibration'
            ELSE 'test' END AS split
FROM n
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH {_SNAP},
n AS (
    SELECT queue_name, snapshot_time,
           row_number() OVER (PARTITION BY queue_name ORDER BY snapshot_time) - 1 AS r,
           count(*) OVER (PARTITION BY queue_name) AS n
    FROM snap),
f AS (SELECT n.*, floor(n / 6) AS m, fold FROM n, range(0, 5) t(fold))
SELECT queue_name, CAST(fold AS INTEGER) AS fold, snapshot_time,
       CASE WHEN r < n - (5 - fold) * m THEN 'train' ELSE 'validate' END AS role
FROM f WHERE m > 0 AND r < n - (5 - fold) * m + m
"""

LABEL_PROFILE_SQL = f"""
WITH {_SNAP},
l AS (SELECT * FROM snap WHERE breach_label IS NOT NULL),
g AS (
    SELECT queue_name, count(*) AS rows, count(DISTINCT queue_name) AS queues,
           count(*) FILTER (WHERE breach_label = 1) AS positives FROM l GROUP BY queue_name
    UNION ALL
    SELECT 'ALL', count(*), count(DISTINCT queue_name), count(*) FILTER (WHERE breach_label = 1)
    FROM l)
SELECT queue_name, rows, queues, positives, positives / rows AS breach_rate,
       CAST((rows - positives) / greatest(1, positives) AS DOUBLE) AS class_weight
FROM g
"""

TRAINING_ROWS_SQL = f"""
WITH {_SNAP},
l AS (SELECT queue_name, snapshot_time, breach_label, count(*) OVER (PARTITION BY queue_name) AS n
      FROM snap WHERE breach_label IS NOT NULL)
SELECT queue_name, snapshot_time, breach_label FROM l WHERE n >= 200
"""

LABEL_DIFFICULTY_SQL = f"""
WITH {_SNAP},
l AS (SELECT queue_name, snapshot_time, breach_label, avg(breach_label) OVER (PARTITION BY queue_name) AS breach_rate
      FROM snap WHERE breach_label IS NOT NULL)
SELECT *, CASE WHEN breach_label = 0 AND breach_rate < 0.3 THEN 'easy'
               WHEN breach_label = 1 AND breach_rate < 0.15 THEN 'hard' ELSE 'medium' END AS difficulty
FROM l
"""
