"""Jobs over the raw event messages of the live topic: decoding, validation and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuepulse.operators import messages as msg
from queuepulse.sources import tables


def validated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its validation outcome (internal columns included)."""
    return msg.validate_messages(tables.event_messages(spark, folder), tables.queues(spark, folder))


def validate_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message classified valid or rejected with the first failing check's reason."""
    return validated_messages(spark, folder).select("msg_id", "event_id", "is_valid", "reason")


def parse_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event fields decoded from each message, undecodable values left null."""
    return msg.parse_payloads(tables.event_messages(spark, folder))


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, valid share and count per rejection reason over all messages."""
    return msg.quality_report(validated_messages(spark, folder).select("reason"))


def dedup_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries of an event id within five minutes of the delivery that opened the period."""
    return msg.dedup_event_ids(tables.event_messages(spark, folder))
