"""Live events against the exported history: made-up events for every status, and whole tables."""

import os
from datetime import datetime, timedelta
from queuepulse.operators.reconcile import missing_events
from queuepulse.sources import tables

T0 = datetime(2024, 1, 1)


def test_every_status(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    landed = spark.createDataFrame([("a", at(0)), ("new", at(5)), ("b", at(10)), (None, at(3))], "event_id string, event_time timestamp")
    log = spark.createDataFrame(
        [("a", at(0)), (" b ", at(99)), ("late", at(11)), ("bad", at(10)), ("bad", at(50)), ("lost", at(0)), ("lost", at(0)), (None, at(1))],
        "event_id string, event_time timestamp")
    checked = spark.createDataFrame(
        [(3, "bad", 20, "negative_seq"), (2, "bad\t", 10, "unknown_queue"), (1, "bad", 10, "missing_fields"), (4, "a", 1, "duplicate_event_id"),
         (5, "a", 0, None), (6, "new", 0, None), (7, "other", 0, "malformed_json")],
        "msg_id long, event_id string, received_us long, reason string")
    assert sorted(missing_events(landed, log, checked).collect()) == [
        ("bad", "rejected", "missing_fields"), ("lost", "not_received", None), ("new", "not_in_log", None)]
    assert missing_events(landed.limit(0), log, checked).isEmpty()
