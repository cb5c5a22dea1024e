"""Cleaning of the recorded case event history.

The exported log repeats events (redeliveries and replays share an
``event_id``), pads or mis-cases queue names and pads case ids.  Every
history-based job starts from :func:`clean_case_events`: one row per event id,
trimmed names, and only queues of the queue dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.sources.tables import small_side

EVENT_COLUMNS = ["event_id", "case_id", "queue_name", "event_type", "event_time",
                 "complexity", "sla_deadline", "assigned_agent", "seq", "ingested_at"]


def unique_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the row with the earliest ``ingested_at``.

    Ties (and ids whose repeats disagree) are broken by the remaining columns,
    so the choice does not depend on partitioning.  This is a hash aggregate
    with a map-side partial step: repeats collapse before the shuffle.
    """
    cols = [c for c in (columns or EVENT_COLUMNS) if c not in ("event_id", "ingested_at")]
    order = (["ingested_at"] if "ingested_at" in log.columns else []) + cols
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("best")
    return log.groupBy("event_id").agg(best).select("event_id", "best.*")


def clean_case_events(log: DataFrame, queues: DataFrame,
                      columns: list[str] | None = None) -> DataFrame:
    """Unique events with trimmed ``case_id``/``queue_name``, restricted to known queues.

    The queue dimension is semi-joined (broadcast when its size is proven small),
    so no fact-side shuffle is added for the filter.
    """
    cols = columns or ["event_id", "case_id", "queue_name", "event_type", "event_time",
                       "complexity", "sla_deadline"]
    events = unique_events(log.select(*cols, "ingested_at"), cols).drop("ingested_at")
    events = (events
              .withColumn("queue_name", F.trim("queue_name"))
              .withColumn("case_id", F.trim("case_id")))
    names = small_side(queues.select("queue_name").distinct())
    return events.join(names, "queue_name", "left_semi")
