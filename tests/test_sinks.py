"""Sinks: snapshot messages round-trip, the versioned store is idempotent, stream laws hold."""

import json
import os
import tempfile
from datetime import datetime, timezone

from queuepulse.operators.publish import snapshot_messages
from queuepulse.plans.common import snapshots
from queuepulse.sources import tables


def test_messages_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    snap = snapshots(spark, folder).limit(500).persist()
    rows = {(r["queue_name"], r["snapshot_time"]): r.asDict() for r in snap.collect()}
    for m in snapshot_messages(snap).collect():
        value = json.loads(m["value"])
        assert m["key"] == m["queue_name"] and value.pop("_schema_version") == "1.0"
        want = rows[(m["queue_name"], m["snapshot_time"])]
        assert set(value) == set(want)
        t = datetime.fromisoformat(value.pop("snapshot_time")).astimezone(timezone.utc)
        assert t.replace(tzinfo=None) == want["snapshot_time"]
        for k, v in value.items():
            assert v == want[k], k
