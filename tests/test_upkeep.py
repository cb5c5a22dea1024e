"""Late events change stored snapshots as a rebuild would, and nothing else."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from queuepulse.operators import upkeep
from queuepulse.operators.features import SNAPSHOT_COLUMNS
from queuepulse.plans import snapshot_jobs
from queuepulse.plans.common import snapshots
from queuepulse.sources import tables


def same_rows(a, b):
    return not a.exceptAll(b).take(1) and not b.exceptAll(a).take(1)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_refresh_equals_rebuild(spark, data_root, which):
    folder, root = os.path.join(data_root, which), tempfile.mkdtemp(prefix="upkeep-")
    log, queues = tables.case_events(spark, folder), tables.queues(spark, folder)
    changed = snapshot_jobs.refresh_late_snapshots(spark, folder, root)
    rebuilt = snapshots(spark, folder).select(*SNAPSHOT_COLUMNS).persist()
    assert same_rows(upkeep.stored_snapshots(spark, root), rebuilt)
    latest = log.agg(F.max("event_time")).first()[0]
    before = log.where(F.col("ingested_at") < latest - timedelta(hours=96))
    old = upkeep.feature_snapshots(upkeep.clean_case_events(before, queues), queues).select(*SNAPSHOT_COLUMNS)
    assert same_rows(changed.select(*SNAPSHOT_COLUMNS), rebuilt.exceptAll(old))
    keys = ["queue_name", "snapshot_time"]
    assert not changed.where("is_new").select(*keys).exceptAll(rebuilt.select(*keys).exceptAll(old.select(*keys))).take(1)
    assert snapshot_jobs.refresh_late_snapshots(spark, folder, root).isEmpty()
    assert same_rows(upkeep.stored_snapshots(spark, root), rebuilt)


def test_loads_in_many_steps(spark):
    """Made-up events, some before the first tick and some of cases that were complete."""
    start = datetime(2026, 3, 1, 10)
    at = lambda minutes: start + timedelta(minutes=minutes)
    queues = spark.createDataFrame([("a", 2.0, 3), ("b", 1.0, 1)], "queue_name string, sla_hours double, max_agents int")
    batches = [
        [("1", "c1", "ARRIVE", 0, 90), ("2", "c2", "ARRIVE", 7, 60), ("3", "c1", "START", 20, None)],
        [("4", "c1", "COMPLETE", 100, None), ("1", "c1", "ARRIVE", 0, 90)],  # one repeats
        [("5", "c0", "ARRIVE", -200, -100), ("6", "c1", "ARRIVE", -5, 30)],  # before all others
        [("7", "c1", "COMPLETE", 25, None), ("8", "c0", "COMPLETE", -90, None), ("9", "c3", "ARRIVE", 260, 100)],
        [("9", "c3", "ARRIVE", 260, 100)]]
    rows, root = [], tempfile.mkdtemp(prefix="upkeep-")
    for day, batch in enumerate(batches, 1):
        rows += [(event, case, " a " if case == "c1" else "a", kind, at(minutes), "HIGH", None if due is None else at(due),
                  start + timedelta(days=day)) for event, case, kind, minutes, due in batch]
        log = spark.createDataFrame(rows, "event_id string, case_id string, queue_name string, event_type string, "
                                    "event_time timestamp, complexity string, sla_deadline timestamp, ingested_at timestamp")
        changed = upkeep.refresh_snapshots(log, queues, root)
        rebuilt = upkeep.feature_snapshots(upkeep.clean_case_events(log, queues), queues)
        assert same_rows(upkeep.stored_snapshots(spark, root), rebuilt), day
        assert changed.isEmpty() == (day == 5)
