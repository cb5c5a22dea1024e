"""Live queue features from the stream of validated events.

Every five minutes each queue gets features over the trailing hour ``[t-60m, t)``
of event time.  An event changes the twelve ticks whose hour holds it, however late it
arrives.  So each micro-batch stores its events by date, computes the ticks that
it touches anew from the stored events around them, and merges these rows into the
snapshot table.  The stream itself keeps no windows: between batches it remembers
each queue's first and last event time, nothing else.

The continuous form has a row for every tick of each queue seen so far, from
the tick after its first event to the tick at or after the latest event, with zeros
while the queue is idle.  A batch adds the ticks that the stream has newly reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.functions.columns import (
    MICROS_PER_MINUTE, calendar_columns, ceil_div, complexity_weight_tenths, floor_div,
    from_micros, micros, utc_date,
)
from queuepulse.operators.publish import snapshot_messages
from queuepulse.operators.store import FILES_PER_DATE, read_if_any, read_store, upsert_rows
from queuepulse.session import is_folder
from queuepulse.sources.tables import hours_to_micros
from queuepulse.streaming.runner import run_available, write_batch

STEP_MINUTES, WINDOW_MINUTES = 5, 60
LIVE_COLUMNS = ["queue_name", "snapshot_time", "wip_count", "throughput_15m", "throughput_30m",
                "throughput_60m", "utilization_rate", "time_pressure", "complexity_backlog",
                "sla_hours", "hour_of_day", "day_of_week", "is_weekend"]
COUNTED = LIVE_COLUMNS[2:9]  # zero while a queue is idle
_STEP = STEP_MINUTES * MICROS_PER_MINUTE
_PANES = WINDOW_MINUTES // STEP_MINUTES


def _ticks(low, high) -> F.Column:
    """The ticks from ``low`` to ``high``, both included; none if ``low`` is larger."""
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<long>"))


def _ticks_after(pane) -> F.Column:
    """The ticks whose trailing hour holds the five minutes ``pane``."""
    return F.sequence(pane + 1, pane + _PANES)


def touched_ticks(events: DataFrame) -> DataFrame:
    """``queue_name`` and ``tick`` of every trailing hour that holds one of ``events``, once."""
    panes = events.select("queue_name", floor_div(micros("event_time"), _STEP).alias("pane")).distinct()
    return panes.select("queue_name", F.explode(_ticks_after(F.col("pane"))).alias("tick")).distinct()


def _open_cases(events: DataFrame) -> DataFrame:
    """Per queue and tick: how many cases arrived in the trailing hour and were not completed in it."""
    panes = lambda kind: F.collect_set(F.when(F.col("event_type") == kind, F.col("pane")))
    ticks = lambda panes: F.flatten(F.transform(panes, _ticks_after))
    cases = events.where("case_id is not null and event_type in ('ARRIVE', 'COMPLETE')").groupBy("queue_name", "case_id").agg(
        panes("ARRIVE").alias("arrived"), panes("COMPLETE").alias("completed"))
    return cases.select("queue_name", F.explode(F.array_except(ticks("arrived"), ticks("completed"))).alias("tick")).groupBy(
        "queue_name", "tick").agg(F.count(F.lit(1)).alias("wip"))


def _pressing_arrivals(events: DataFrame) -> DataFrame:
    """Per queue and tick: arrivals of the trailing hour whose deadline is less than a fifth of the SLA ahead."""
    due, lead = micros("sla_deadline"), hours_to_micros(F.col("sla_hours") * F.lit(0.2))
    near = events.where(F.col("event_type") == "ARRIVE").select(
        "queue_name", "pane", ceil_div(due - lead, _STEP).alias("low"), floor_div(due, _STEP).alias("high")).where("low is not null")
    ticks = _ticks(F.greatest("low", F.col("pane") + 1), F.least("high", F.col("pane") + _PANES))
    return near.select("queue_name", F.explode(ticks).alias("tick")).groupBy("queue_name", "tick").agg(
        F.count(F.lit(1)).alias("pressure"))


def window_aggregates(events: DataFrame, queues: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per ``wanted`` queue and tick: the raw counts of the trailing hour behind the live features.

    Events are counted per five minutes first, so that a trailing hour adds up twelve
    counts however many events it holds.
    """
    conf = F.broadcast(queues.select("queue_name", "sla_hours", "max_agents"))
    ev = events.where("event_time is not null").join(conf, "queue_name").withColumn("pane", floor_div(micros("event_time"), _STEP))
    typ = F.col("event_type")
    panes = ev.groupBy("queue_name", "pane").agg(
        F.count(F.when(typ == "COMPLETE", 1)).alias("completes"), F.count(F.when(typ == "START", 1)).alias("starts"),
        F.sum(F.when(typ == "ARRIVE", complexity_weight_tenths("complexity")).otherwise(0)).alias("backlog"),
        F.max("sla_hours").alias("sla_hours"), F.max("max_agents").alias("max_agents"))

    def completes_since(minutes):
        recent = F.col("tick") - F.col("pane") <= minutes // STEP_MINUTES
        return F.when(recent, F.col("completes")).otherwise(0).alias(f"c{minutes}")

    counts = panes.withColumn("tick", F.explode(_ticks_after(F.col("pane")))).select(
        "queue_name", "tick", *[completes_since(m) for m in (15, 30, 60)], "starts", "backlog", "sla_hours", "max_agents")
    for more in (_open_cases(ev), _pressing_arrivals(ev)):
        counts = counts.unionByName(more, allowMissingColumns=True)
    return counts.join(wanted, ["queue_name", "tick"], "left_semi").groupBy("queue_name", "tick").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("c15", "c30", "c60", "starts", "backlog", "wip", "pressure")],
        F.max("sla_hours").alias("sla_hours"), F.max("max_agents").alias("max_agents"))


def features(agg: DataFrame) -> DataFrame:
    """Live feature rows from the counts of :func:`window_aggregates`."""
    wip = F.col("wip").cast("double")
    t = from_micros(F.col("tick") * F.lit(_STEP))
    util = F.when(F.col("max_agents") == 0, F.lit(0.0)).otherwise(
        F.round(F.least(F.lit(1.0), F.col("starts") / F.col("max_agents")), 4))
    return agg.select(
        "queue_name", t.alias("snapshot_time"), wip.alias("wip_count"),
        (F.col("c15") * 4).cast("double").alias("throughput_15m"),
        (F.col("c30") * 2).cast("double").alias("throughput_30m"),
        F.col("c60").cast("double").alias("throughput_60m"),
        util.alias("utilization_rate"),
        F.round(F.least(F.lit(1.0), F.col("pressure") / F.greatest(F.lit(1.0), wip)), 4)
        .alias("time_pressure"),
        F.round(F.col("backlog") / F.lit(10.0), 2).alias("complexity_backlog"),
        F.col("sla_hours").cast("double").alias("sla_hours"), *calendar_columns(t))


def _store_events(events: DataFrame, path: str, batch_id: int) -> None:
    """Keep a batch's events by date; a replayed batch replaces its own."""
    dated = events.withColumn("event_date", utc_date("event_time")).withColumn("batch_id", F.lit(batch_id))
    (dated.repartition("event_date", F.pmod(F.xxhash64("case_id"), F.lit(FILES_PER_DATE))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(path))


def _events_around(ticks: DataFrame, path: str) -> DataFrame:
    """The stored events of all dates that the trailing hours of ``ticks`` reach into."""
    spark = ticks.sparkSession
    ends = [utc_date(from_micros((F.col("tick") - back) * F.lit(_STEP))) for back in (_PANES, 0)]
    dates = ticks.select(F.explode(F.array(*ends)).alias("d")).distinct()
    folders = [f"{path}/event_date={row.d}" for row in dates.collect()]  # the dates of one batch
    return spark.read.option("basePath", path).parquet(*[folder for folder in folders if is_folder(spark, folder)])


def _merged_spans(events: DataFrame, before: DataFrame | None) -> DataFrame:
    """First and last event time of every queue seen so far."""
    x = micros("event_time")
    spans = events.select("queue_name", x.alias("first_us"), x.alias("last_us"))
    if before is not None:
        spans = spans.unionByName(before)
    return spans.groupBy("queue_name").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))


def _tick_ranges(spans: DataFrame) -> DataFrame:
    """``low`` and ``high``: the first and last tick of every queue; the last one is the same for all."""
    latest = spans.agg(ceil_div(F.max("last_us"), _STEP).alias("high"))
    return spans.select("queue_name", (floor_div("first_us", _STEP) + 1).alias("low")).crossJoin(F.broadcast(latest))


def _new_ticks(ranges: DataFrame, before: DataFrame | None) -> DataFrame:
    """Ticks inside ``ranges`` that the ranges ``before`` did not have."""
    low, high = F.col("low"), F.col("high")
    if before is None:
        return ranges.select("queue_name", F.explode(_ticks(low, high)).alias("tick"))
    old = before.select("queue_name", F.col("low").alias("old_low"), F.col("high").alias("old_high"))
    added = F.concat(_ticks(low, F.col("old_low") - 1), _ticks(F.col("old_high") + 1, high))
    return ranges.join(old, "queue_name", "left").select("queue_name", F.explode(
        F.when(F.col("old_low").isNull(), _ticks(low, high)).otherwise(added)).alias("tick"))


def continuous(ticks: DataFrame, live: DataFrame, queues: DataFrame) -> DataFrame:
    """The features at each of ``ticks``: the row of ``live``, or zeros where it has none."""
    conf = F.broadcast(queues.select("queue_name", F.col("sla_hours").cast("double").alias("_sla")))
    grid = ticks.select("queue_name", from_micros(F.col("tick") * F.lit(_STEP)).alias("snapshot_time"))
    counts = live.select("queue_name", "snapshot_time", *COUNTED)
    return grid.join(counts, ["queue_name", "snapshot_time"], "left").join(conf, "queue_name").select(
        "queue_name", "snapshot_time", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in COUNTED],
        F.col("_sla").alias("sla_hours"), *calendar_columns(F.col("snapshot_time")))


def run_live(spark: SparkSession, events: DataFrame, queues: DataFrame, out_root: str,
             checkpoint: str) -> dict[str, str]:
    """Consume a stream of validated events; keep the live and continuous snapshot tables.

    ``snapshots`` and ``continuous`` are read with :func:`live_table`.  ``latest`` and
    ``messages`` have a folder per batch with the rows that it changed: each queue's
    newest one, and all as keyed messages.
    """
    paths = {name: f"{out_root.rstrip('/')}/{name}"
             for name in ("events", "spans", "snapshots", "latest", "messages", "continuous")}
    q = queues.select("queue_name", "sla_hours", "max_agents").persist()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(F.broadcast(q), "queue_name", "left_semi").persist()
        before = read_if_any(spark, f"{paths['spans']}/batch_id={batch_id - 1}")
        write_batch(_merged_spans(new, before).coalesce(1), paths["spans"], batch_id)
        if not new.isEmpty():
            _store_events(new, paths["events"], batch_id)
            touched = touched_ticks(new).persist()
            changed = features(window_aggregates(_events_around(touched, paths["events"]), q, touched)).persist()
            upsert_rows(changed, paths["snapshots"])
            newest = changed.groupBy("queue_name").agg(F.max_by(F.struct(*LIVE_COLUMNS[1:]), "snapshot_time").alias("s"))
            write_batch(newest.select("queue_name", "s.*"), paths["latest"], batch_id)
            write_batch(snapshot_messages(changed), paths["messages"], batch_id)
            ranges = _tick_ranges(spark.read.parquet(f"{paths['spans']}/batch_id={batch_id}"))
            again = changed.select("queue_name", (micros("snapshot_time") / _STEP).cast("long").alias("tick")).join(
                ranges, "queue_name").where("tick between low and high").select("queue_name", "tick")
            reached = _new_ticks(ranges, None if before is None else _tick_ranges(before))
            ticks = reached.unionByName(again).distinct().persist()
            first = ticks.agg(F.min("tick")).first()[0]
            if first is not None:
                recent = read_store(spark, paths["snapshots"]).where(F.col("snapshot_time") >= from_micros(F.lit(first * _STEP)))
                upsert_rows(continuous(ticks, recent, q), paths["continuous"])
            for table in (touched, changed, ticks):
                table.unpersist()
        new.unpersist()

    run_available(events, on_batch, checkpoint)
    q.unpersist()
    return paths


def live_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table ``snapshots`` or ``continuous`` that :func:`run_live` keeps."""
    stored = read_store(spark, path)
    if stored is None:
        kinds = ["string", "timestamp"] + ["double"] * (len(LIVE_COLUMNS) - 2)
        return spark.createDataFrame([], ", ".join(map(" ".join, zip(LIVE_COLUMNS, kinds))))
    return stored.select(*LIVE_COLUMNS)
