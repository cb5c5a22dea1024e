"""Readers for the operations tables stored as Parquet files in one folder.

Each table is ``{folder}/{name}.parquet``.  Readers select the columns an
operator needs, so the scan reads only those (``ReadSchema`` in the plan), and
leave filtering to Catalyst so predicates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR

TABLES = (
    "work_queues", "agents", "scenario_changes", "case_event_log", "event_messages",
    "prediction_log", "alert_log", "scenario_runs", "forecast_errors", "queue_states",
)

# A fixed-size dimension larger than this is joined without a broadcast.
DIMENSION_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def queues(spark: SparkSession, folder: str) -> DataFrame:
    """The queue dimension: name, id, SLA hours, arrival rate and agent limits."""
    return read_table(spark, folder, "work_queues").select(
        "queue_id", "queue_name", "sla_hours", "arrival_rate",
        "min_agents", "default_agents", "max_agents")


def small_side(df: DataFrame, limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave the join to the planner.

    Use only on dimension-sized inputs: the count runs a job over ``df``.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def case_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_event_log")


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def scenario_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scenario_runs")


def queue_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_states")


def hours_to_micros(col) -> "F.Column":
    """Hours (double) as whole microseconds."""
    return F.round(col * F.lit(float(MICROS_PER_HOUR))).cast("long")
