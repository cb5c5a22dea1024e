"""Encoding snapshots and recorded events as keyed JSON messages for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA_VERSION = "1.0"
_TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """``queue_name, snapshot_time, key, value``: the queue as key, the row as a JSON object.

    The object holds every snapshot column, times as ISO-8601 UTC text, plus
    ``_schema_version``.
    """
    fields = [F.date_format(F.col(c), _TIME_TEXT).alias(c)
              if dict(snapshots.dtypes)[c] == "timestamp" else F.col(c) for c in snapshots.columns]
    value = F.to_json(F.struct(*fields, F.lit(SCHEMA_VERSION).alias("_schema_version")))
    return snapshots.select("queue_name", "snapshot_time", F.col("queue_name").alias("key"),
                            value.alias("value"))


def event_messages(events: DataFrame) -> DataFrame:
    """``event_id``, ``key`` and ``value`` of recorded events, as live producers would send them.

    Values stay as recorded, dirty ones too: checking them is up to the reader.
    Null fields are left out, but for the deadline, which every message has.
    """
    value = F.to_json(F.struct(
        "event_id", "case_id", "queue_name", "event_type", F.date_format("event_time", _TIME_TEXT).alias("timestamp"),
        F.date_format("sla_deadline", _TIME_TEXT).alias("sla_deadline"), "complexity", "assigned_agent", "seq",
        F.lit("replay").alias("source"), F.lit(SCHEMA_VERSION).alias("_schema_version")))
    without = F.concat(F.lit('{"sla_deadline":null,'), F.substring(value, 2, 2**31 - 1))
    return events.select("event_id", F.col("queue_name").alias("key"),
                         F.when(F.col("sla_deadline").isNull(), without).otherwise(value).alias("value"))
