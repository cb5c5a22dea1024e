"""Five-minute feature snapshots per queue from the case event history.

At every tick ``t`` of a regular grid, for every queue, the snapshot holds work
in progress, trailing throughput, utilization, deadline pressure, complexity
backlog, calendar fields and a present-time breach label.

A direct formulation joins every tick to every earlier event of its queue,
which grows with events times ticks.  Here every event instead contributes one
unbroken run of ticks per measure: a ``+1`` delta at the run's first tick and a
``-1`` at the first tick after it.  Deltas are summed per queue and tick (a
map-side partial aggregate, so the shuffle carries at most one row per queue,
tick and input partition) and a running sum over the small grid turns them
back into counts.  Work grows with events plus ticks.

Let ``up(x)`` be the first tick at or after ``x`` and ``nxt(x)`` the first tick
strictly after ``x``:

========================  =====================================  ==========================
measure                   first tick                             first tick excluded
========================  =====================================  ==========================
arrived / completed case  ``up(first arrival / completion)``     never
event in ``[t-L, t]``     ``up(x)``                              ``nxt(x + L)``
near deadline             ``up(max(a, d - 0.2 * SLA))``          ``nxt(d)``
overdue case              ``min over arrivals max(up(a), nxt(d))`` ``up(first completion)``
========================  =====================================  ==========================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, calendar_columns, ceil_div,
    complexity_weight_tenths, floor_div, from_micros, micros,
)
from queuepulse.sources.tables import hours_to_micros, small_side

SNAPSHOT_COLUMNS = [
    "queue_name", "snapshot_time", "wip_count", "throughput_15m", "throughput_30m",
    "throughput_60m", "utilization_rate", "time_pressure", "complexity_backlog",
    "sla_hours", "hour_of_day", "day_of_week", "is_weekend", "breach_label",
]

FEATURE_COLUMNS = SNAPSHOT_COLUMNS[2:13]

# Counts behind the features.
MEASURES = ["arrived", "completed", "overdue", "tp15", "tp30", "tp60", "starts",
             "backlog", "pressure"]


def _delta(tick, **values):
    """A delta row: the tick and one signed change per measure (0 where absent)."""
    fields = [tick.cast("long").alias("tick")]
    for m in MEASURES:
        v = values.get(m, 0)
        fields.append((v if isinstance(v, Column) else F.lit(v)).cast("long").alias(m))
    return F.struct(*fields)


def tick_bounds(events: DataFrame, step_minutes: int = 5) -> tuple[int, int]:
    """Grid origin (first event floored to the hour) and last tick index, as epoch micros.

    One aggregate row comes back to the driver; no event rows do.
    """
    row = events.agg(F.min(micros("event_time")).alias("lo"),
                     F.max(micros("event_time")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0, -1
    origin = (row["lo"] // MICROS_PER_HOUR) * MICROS_PER_HOUR
    step = step_minutes * MICROS_PER_MINUTE
    return origin, (row["hi"] - origin) // step


def tick_changes(events: DataFrame, queues: DataFrame, step_minutes: int = 5, origin: int = 0) -> DataFrame:
    """What each event and case changes: ``queue_name``, ``tick`` (steps since ``origin``) and a change per measure.

    The running sum of a measure's changes up to a tick is its count there.
    ``events`` and ``queues`` are as for :func:`feature_snapshots`.
    """
    step = step_minutes * MICROS_PER_MINUTE
    o = F.lit(origin)

    def up(x):
        return ceil_div(x - o, step)

    def nxt(x):
        return floor_div(x - o, step) + F.lit(1)

    ev = (events.select("queue_name", "case_id", "event_type",
                        micros("event_time").alias("x"), micros("sla_deadline").alias("d"),
                        "complexity")
          .join(small_side(queues.select("queue_name", "sla_hours")), "queue_name"))

    x, d = F.col("x"), F.col("d")
    window_minutes = {"tp15": 15, "tp30": 30, "tp60": 60}
    is_arrive = F.col("event_type") == "ARRIVE"
    w = complexity_weight_tenths("complexity")
    press_lead = hours_to_micros(F.col("sla_hours") * F.lit(0.2))
    press_start = up(F.greatest(x, d - press_lead))
    press_end = nxt(d)
    row_deltas = F.when(
        F.col("event_type") == "COMPLETE",
        F.array(_delta(up(x), tp15=1, tp30=1, tp60=1),
                *[_delta(nxt(x + F.lit(mins * MICROS_PER_MINUTE)), **{m: -1})
                  for m, mins in window_minutes.items()]),
    ).when(
        F.col("event_type") == "START",
        F.array(_delta(up(x), starts=1),
                _delta(nxt(x + F.lit(60 * MICROS_PER_MINUTE)), starts=-1)),
    ).when(
        is_arrive,
        F.when(d.isNotNull() & (press_start < press_end),
               F.array(_delta(up(x), backlog=w),
                       _delta(nxt(x + F.lit(60 * MICROS_PER_MINUTE)), backlog=-w),
                       _delta(press_start, pressure=1), _delta(press_end, pressure=-1)))
        .otherwise(F.array(_delta(up(x), backlog=w),
                           _delta(nxt(x + F.lit(60 * MICROS_PER_MINUTE)), backlog=-w))),
    )
    row_level = ev.select("queue_name", F.explode(row_deltas).alias("dl"))

    cases = ev.groupBy("queue_name", "case_id").agg(
        F.min(F.when(is_arrive, x)).alias("fa"),
        F.min(F.when(F.col("event_type") == "COMPLETE", x)).alias("fc"),
        F.min(F.when(is_arrive & d.isNotNull(), F.greatest(up(x), nxt(d)))).alias("ov"),
    )
    fa, fc, ov = F.col("fa"), F.col("fc"), F.col("ov")
    ov_end = up(fc)
    case_deltas = F.filter(
        F.array(
            F.when(fa.isNotNull(), _delta(up(fa), arrived=1)),
            F.when(fc.isNotNull(), _delta(up(fc), completed=1)),
            F.when(ov.isNotNull() & (fc.isNull() | (ov < ov_end)), _delta(ov, overdue=1)),
            F.when(ov.isNotNull() & fc.isNotNull() & (ov < ov_end), _delta(ov_end, overdue=-1)),
        ),
        lambda e: e.isNotNull(),
    )
    case_level = cases.select("queue_name", F.explode(case_deltas).alias("dl"))

    return row_level.unionByName(case_level).select("queue_name", "dl.*")


def snapshot_rows(counts: DataFrame, queues: DataFrame, step_minutes: int = 5, origin: int = 0,
                  keep_counts: bool = False) -> DataFrame:
    """Snapshot columns from the counts (``queue_name``, ``tick`` and every measure), which may stay beside them."""
    wip = F.greatest(F.lit(0), F.col("arrived") - F.col("completed")).cast("double")
    t = from_micros(F.lit(origin) + F.col("tick") * F.lit(step_minutes * MICROS_PER_MINUTE))
    util = F.when(F.col("max_agents") == 0, F.lit(0.0)).otherwise(
        F.round(F.least(F.lit(1.0), F.col("starts") / F.col("max_agents")), 4))
    conf = small_side(queues.select("queue_name", "sla_hours", "max_agents"))
    return (counts.join(conf, "queue_name")
            .select(
                "queue_name",
                t.alias("snapshot_time"),
                wip.alias("wip_count"),
                (F.col("tp15") * 4).cast("double").alias("throughput_15m"),
                (F.col("tp30") * 2).cast("double").alias("throughput_30m"),
                F.col("tp60").cast("double").alias("throughput_60m"),
                util.alias("utilization_rate"),
                F.round(F.least(F.lit(1.0), F.col("pressure") / F.greatest(F.lit(1.0), wip)), 4)
                .alias("time_pressure"),
                F.round(F.col("backlog") / F.lit(10.0), 2).alias("complexity_backlog"),
                F.col("sla_hours").cast("double").alias("sla_hours"),
                *calendar_columns(t),
                F.when(F.col("overdue") > 0, 1).otherwise(0).cast("int").alias("breach_label"),
                *([F.col(m) for m in MEASURES] if keep_counts else []),
            ))


def feature_snapshots(events: DataFrame, queues: DataFrame, step_minutes: int = 5,
                      bounds: tuple[int, int] | None = None, keep_counts: bool = False) -> DataFrame:
    """Snapshot rows for every queue of ``queues`` at every tick of the event span.

    ``events`` are cleaned case events, one row per event id (see
    ``clean_case_events``), with ``queue_name, case_id, event_type, event_time, complexity,
    sla_deadline``.  ``queues`` needs ``queue_name, sla_hours, max_agents``.
    ``keep_counts`` adds the counts behind the features (see :data:`MEASURES`).
    """
    origin, last = bounds if bounds is not None else tick_bounds(events, step_minutes)
    grid = small_side(queues.select("queue_name")).select(
        "queue_name", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("tick"))
    zero = grid.select("queue_name", _delta(F.col("tick")).alias("dl")).select("queue_name", "dl.*")
    sums = (tick_changes(events, queues, step_minutes, origin).unionByName(zero)
            .where((F.col("tick") >= 0) & (F.col("tick") <= last))
            .groupBy("queue_name", "tick")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    running = Window.partitionBy("queue_name").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = sums.select("queue_name", "tick", *[F.sum(m).over(running).alias(m) for m in MEASURES])
    return snapshot_rows(counts, queues, step_minutes, origin, keep_counts)
