"""Recorded events go through a topic and come back, whatever its format."""

import json
import os
import sys
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceWriter, SimpleDataSourceStreamReader, WriterCommitMessage
from queuepulse.plans import case_jobs
from queuepulse.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Spark's workers cannot import the tests


class FolderTopic(DataSource):
    """A topic with binary keys and values, partitions and offsets, kept as one JSON file per writing task."""

    @classmethod
    def name(cls):
        return "folder_topic"

    def schema(self):
        return "key binary, value binary, partition int, offset long, timestamp timestamp"

    def writer(self, schema, overwrite):
        return TopicWriter(self.options["path"])

    def simpleStreamReader(self, schema):
        return TopicReader(self.options["path"])


class TopicWriter(DataSourceWriter):
    def __init__(self, path):
        self.path = path

    def write(self, rows):
        Path(self.path).mkdir(exist_ok=True, parents=True)
        Path(self.path, uuid4().hex).write_text(json.dumps([(row.key, row.value) for row in rows]))
        return WriterCommitMessage()


class TopicReader(SimpleDataSourceStreamReader):
    def __init__(self, path):
        self.path = path

    def initialOffset(self):
        return {"files": 0}

    def read(self, start):
        end = {"files": len(os.listdir(self.path))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        now, rows = datetime(2026, 3, 1, tzinfo=timezone.utc), []
        for part, name in enumerate(sorted(os.listdir(self.path))[start["files"]:end["files"]], start["files"]):
            for i, (key, value) in enumerate(json.loads(Path(self.path, name).read_text())):
                rows.append((key.encode(), value.encode(), part, i, now))
        return iter(rows)


def test_messages_hold_the_recorded_events(spark, data_root):
    folder = os.path.join(data_root, "odd")
    events = {row.event_id: row for row in case_jobs.archive_event_log(spark, folder).collect()}
    for row in case_jobs.publish_event_history(spark, folder).collect():
        event, value = events[row.event_id], json.loads(row.value)
        assert row.key == value["queue_name"] == event.queue_name
        assert value["source"] == "replay" and value["_schema_version"] == "1.0"
        for name in ("case_id", "event_type", "complexity", "assigned_agent", "seq"):
            assert value.get(name) == event[name] and (name in value) == (event[name] is not None)
        time = lambda text: None if text is None else datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        assert time(value["timestamp"]) == event.event_time and time(value["sla_deadline"]) == event.sla_deadline
