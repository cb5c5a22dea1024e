"""Inputs shared by several jobs, each built lazily from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.operators.events import clean_case_events
from queuepulse.operators.features import feature_snapshots, tick_bounds
from queuepulse.sources import tables
from queuepulse.sources.tables import small_side


def history_events(spark: SparkSession, folder: str) -> DataFrame:
    """The case event history: one row per event id, known queues only, names trimmed."""
    return clean_case_events(tables.case_events(spark, folder), tables.queues(spark, folder))


def history_bounds(spark: SparkSession, folder: str, step_minutes: int = 5) -> tuple[int, int]:
    """Grid bounds of the history, read from the raw log without removing repeats.

    A repeated event id repeats the same event time, so the earliest and latest
    times of known queues are the same with or without repeats, and this needs
    no shuffle.
    """
    log = tables.case_events(spark, folder).select(F.trim("queue_name").alias("queue_name"),
                                                   "event_time")
    names = small_side(tables.queues(spark, folder).select("queue_name").distinct())
    return tick_bounds(log.join(names, "queue_name", "left_semi"), step_minutes)


def snapshots(spark: SparkSession, folder: str, step_minutes: int = 5) -> DataFrame:
    """Five-minute feature snapshots of every queue over the recorded history."""
    events = history_events(spark, folder)
    return feature_snapshots(events, tables.queues(spark, folder), step_minutes,
                             history_bounds(spark, folder, step_minutes))
