"""Comparing what a live stream delivered with the exported event history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.functions.columns import micros, trimmed


def missing_events(landed: DataFrame, log: DataFrame, checked: DataFrame) -> DataFrame:
    """``event_id``, ``status`` and ``reason`` of every event that only one side has.

    ``landed`` are the stream's valid events, ``log`` is the exported history and
    ``checked`` holds every message with the ``reason`` of its rejection.  Logged events
    are expected live if their earliest time lies within that of the landed ones.

    - ``not_in_log``: landed, but not in the history at any time.
    - ``rejected``: expected, but none of its messages landed; ``reason`` is that of the first one.
    - ``not_received``: expected, but no message has its id.

    The three sides meet in one aggregate per event id, so repeats add nothing.
    """
    no_time, no_message = F.lit(None).cast("long"), F.lit(None).cast("struct<at:long,msg_id:long,reason:string>")
    event_id = trimmed(F.col("event_id")).alias("event_id")
    sides = landed.select(event_id, F.lit(True).alias("landed"), no_time.alias("logged"), no_message.alias("message"))
    sides = sides.unionByName(log.select(event_id, F.lit(False).alias("landed"), micros("event_time").alias("logged"),
                                         no_message.alias("message")))
    sides = sides.unionByName(checked.select(event_id, F.lit(False).alias("landed"), no_time.alias("logged"), F.struct(
        F.col("received_us").alias("at"), F.col("msg_id"), F.col("reason")).alias("message")))
    events = sides.where("event_id is not null").groupBy("event_id").agg(
        F.max("landed").alias("landed"), F.min("logged").alias("logged"), F.min("message").alias("message"))
    span = landed.agg(F.min(micros("event_time")).alias("first"), F.max(micros("event_time")).alias("last"))
    expected = ~F.col("landed") & F.col("logged").between(F.col("first"), F.col("last"))
    status = (F.when(F.col("landed") & F.col("logged").isNull(), "not_in_log")
              .when(expected & F.col("message").isNotNull(), "rejected").when(expected, "not_received"))
    return events.crossJoin(F.broadcast(span)).withColumn("status", status).where("status is not null").select(
        "event_id", "status", F.when(F.col("status") == "rejected", F.col("message.reason")).alias("reason"))
