"""Keyed messages written to and read from any storage that Spark knows by a format name.

A message has a ``key`` and a ``value``.  With the format ``kafka`` and its options
they go to a topic; with ``parquet`` or ``json`` and a path they go to files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_FORMATS = ("parquet", "json", "orc", "csv")


def write_messages(messages: DataFrame, format: str, options: dict[str, str]) -> None:
    """Append ``key`` and ``value`` of ``messages`` to the topic or folder that ``options`` name."""
    messages.select("key", "value").write.format(format).options(**options).mode("append").save()


def read_message_stream(spark: SparkSession, format: str, options: dict[str, str]) -> DataFrame:
    """Messages as they arrive: ``msg_id``, ``payload`` and ``received_at``.

    A topic's partition, offset and time of receipt are used where it has them.
    Otherwise a message is numbered by a hash of its content, and its time is that
    of the micro-batch.
    """
    reader = spark.readStream.format(format).options(**options)
    if format in FILE_FORMATS:
        reader = reader.schema("key string, value string")
    raw = reader.load()
    if {"partition", "offset"} <= set(raw.columns):
        number = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    else:
        number = F.xxhash64("key", "value")
    time = F.col("timestamp") if "timestamp" in raw.columns else F.current_timestamp()
    return raw.select(number.alias("msg_id"), F.col("value").cast("string").alias("payload"), time.alias("received_at"))
