"""Keeping stored feature snapshots right as late events arrive, without building them anew.

The table keeps, beside the features, the counts that they come from.  Late events
change these counts from some tick on.  Their changes are the difference between
what the touched cases contribute with and without the late events, so only the
rows of those cases are read again, and only snapshots whose counts change are
written.  Changes that take effect after the last stored tick, such as a deadline
still to come, wait in a table of their own until the grid reaches them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros
from queuepulse.operators.events import clean_case_events
from queuepulse.operators.features import (
    MEASURES, SNAPSHOT_COLUMNS, feature_snapshots, snapshot_rows, tick_bounds, tick_changes,
)
from queuepulse.operators.store import read_if_any, read_store, upsert_rows
from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

STEP_MINUTES = 5  # divides an hour, so ticks since 1970 fit every grid
_STEP = STEP_MINUTES * MICROS_PER_MINUTE
_LOADS = "number long, loaded long, first long, last long, store long, ahead string"


def _summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy("queue_name", "tick").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.where(F.greatest(*[F.abs(m) for m in MEASURES]) > 0)


def _last_load(spark: SparkSession, root: str):
    loads = read_if_any(spark, f"{root}/loads")
    return None if loads is None else loads.orderBy(F.desc("number")).first()


def _finish(spark: SparkSession, root: str, number: int, loaded: int, first: int, last: int, store: int, ahead: DataFrame) -> None:
    """Record a load.  Until then, the next one starts from the state before it."""
    path = f"{root}/ahead/{uuid.uuid4().hex[:12]}"
    ahead.where(F.col("tick") > last).write.parquet(path)
    spark.createDataFrame([(number, loaded, first, last, store, path)], _LOADS).coalesce(1).write.mode("append").parquet(
        f"{root}/loads")


def _first_load(log: DataFrame, queues: DataFrame, root: str, loaded: int) -> DataFrame | None:
    """Build the table from all rows of ``log``; None without an event of a known queue."""
    events = cut_lineage(clean_case_events(log, queues))
    origin, ticks = tick_bounds(events, STEP_MINUTES)
    if ticks < 0:
        return None
    rows = cut_lineage(feature_snapshots(events, queues, STEP_MINUTES, (origin, ticks), keep_counts=True))
    store = upsert_rows(rows, f"{root}/snapshots")
    first = origin // _STEP
    _finish(log.sparkSession, root, 1, loaded, first, first + ticks, store, _summed(tick_changes(events, queues, STEP_MINUTES)))
    return rows


def _new_events(old: DataFrame, new: DataFrame, queues: DataFrame) -> DataFrame:
    """Events of ``new`` that ``old`` does not have under the same id."""
    ids = new.select("event_id").distinct()
    known = old.select("event_id").join(small_side(ids), "event_id", "left_semi").distinct()
    return cut_lineage(clean_case_events(new.join(small_side(known), "event_id", "left_anti"), queues))


def _events_of(cases: DataFrame, log: DataFrame, queues: DataFrame) -> DataFrame:
    named = small_side(cases.select(F.col("queue_name").alias("_queue"), F.col("case_id").alias("_case")))
    same = (F.trim("queue_name") == F.col("_queue")) & (F.trim("case_id") == F.col("_case"))
    return clean_case_events(log.join(named, same, "left_semi"), queues)


def _changed_counts(changes: DataFrame, ahead: DataFrame, stored: DataFrame, queues: DataFrame, old: tuple[int, int],
                    new: tuple[int, int]) -> DataFrame:
    """The new counts of all snapshots that change or that the grid of ticks did not have before."""
    edges = [tick for tick, needed in ((new[0], new[0] < old[0]), (old[0], new[0] < old[0]), (old[1] + 1, new[1] > old[1])) if needed]
    borders = queues.select("queue_name", F.explode(F.array(*[F.lit(t) for t in edges]).cast("array<long>")).alias("tick"),
                            *[F.lit(0).cast("long").alias(m) for m in MEASURES])
    steps = changes.unionByName(ahead).unionByName(borders).where(F.col("tick") <= new[1]).groupBy("queue_name", "tick").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    by_queue = Window.partitionBy("queue_name").orderBy("tick")
    levels = steps.select("queue_name", "tick", F.lead("tick", 1, new[1] + 1).over(by_queue).alias("until"),
                          *[F.sum(m).over(by_queue).alias(m) for m in MEASURES])
    outside = (F.col("tick") < old[0]) | (F.col("tick") > old[1])
    moved = levels.where(outside | (F.greatest(*[F.abs(m) for m in MEASURES]) > 0)).withColumn(
        "tick", F.explode(F.sequence("tick", F.col("until") - 1)))
    before = stored.select("queue_name", (micros("snapshot_time") / _STEP).cast("long").alias("_tick"),
                           *[F.col(m).alias(f"_{m}") for m in MEASURES])
    # Ticks behind the old grid go on from its last one.
    joined = moved.withColumn("_tick", F.least("tick", F.lit(old[1]))).join(before, ["queue_name", "_tick"], "left")
    return joined.select("queue_name", "tick", *[(F.col(m) + F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in MEASURES])


def refresh_snapshots(log: DataFrame, queues: DataFrame, root: str) -> DataFrame:
    """Bring the snapshots under ``root`` up to date with ``log`` and return the rows that changed.

    ``log`` is the whole event history, to which rows are added in the order of
    ``ingested_at``; a load takes all rows up to the latest one.  ``is_new`` tells
    rows that the table lacked.  A repeated event changes nothing.  Afterwards the
    table equals one built from the whole log, and another call without new
    rows returns nothing.  ``queues`` must not have changed since the first load.
    """
    spark, root = log.sparkSession, root.rstrip("/")
    bound = log.agg(F.max(micros("ingested_at"))).first()[0]
    last = _last_load(spark, root)
    nothing = spark.createDataFrame([], feature_schema(queues))
    if bound is None or last is not None and bound < last.loaded:
        return nothing
    if last is None:
        rows = _first_load(log, queues, root, bound + 1)
        return nothing if rows is None else rows.select(*SNAPSHOT_COLUMNS, F.lit(True).alias("is_new"))
    old_log, new_log = (log.where(test) for test in (micros("ingested_at") < last.loaded, micros("ingested_at") >= last.loaded))
    late = _new_events(old_log, new_log, queues)
    span = late.agg(F.min(micros("event_time")), F.max(micros("event_time"))).first()
    ahead = spark.read.parquet(last.ahead)
    if span[0] is None:
        _finish(spark, root, last.number + 1, bound + 1, last.first, last.last, last.store, ahead)
        return nothing
    known = _events_of(late.select("queue_name", "case_id").distinct(), old_log, queues)
    without = tick_changes(known, queues, STEP_MINUTES)
    changes = cut_lineage(_summed(tick_changes(known.unionByName(late), queues, STEP_MINUTES).unionByName(
        without.select("queue_name", "tick", *[(-F.col(m)).alias(m) for m in MEASURES]))))
    old = (last.first, last.last)
    new = (min(old[0], span[0] // MICROS_PER_HOUR * MICROS_PER_HOUR // _STEP), max(old[1], span[1] // _STEP))
    stored = read_store(spark, f"{root}/snapshots", last.store)
    counts = _changed_counts(changes, ahead, stored, queues, old, new)
    rows = cut_lineage(snapshot_rows(counts, queues, STEP_MINUTES, keep_counts=True))
    store = upsert_rows(rows, f"{root}/snapshots", last.store)
    _finish(spark, root, last.number + 1, bound + 1, *new, store, _summed(ahead.unionByName(changes)))
    # Counts can change without a feature that shows it.
    before = stored.select("queue_name", "snapshot_time", F.struct(*SNAPSHOT_COLUMNS[2:]).alias("before"))
    compared = rows.join(before, ["queue_name", "snapshot_time"], "left")
    return compared.where(~F.col("before").eqNullSafe(F.struct(*SNAPSHOT_COLUMNS[2:]))).select(
        *SNAPSHOT_COLUMNS, F.col("before").isNull().alias("is_new"))


def feature_schema(queues: DataFrame):
    """The schema of changed snapshots."""
    none = queues.select("queue_name", *[F.lit(0).cast("long").alias(m) for m in ("tick", *MEASURES)])
    return snapshot_rows(none, queues).select(*SNAPSHOT_COLUMNS, F.lit(True).alias("is_new")).schema


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot table that :func:`refresh_snapshots` keeps."""
    return read_store(spark, f"{root.rstrip('/')}/snapshots").select(*SNAPSHOT_COLUMNS)
