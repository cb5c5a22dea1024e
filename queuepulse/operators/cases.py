"""Case-level views of the event history: lifecycles, open cases, period KPIs, timelines.

Recorded cases stand in for simulated ones: a period of recorded arrivals plays
the role of one simulation run, so the KPI tables have the same shape as
scenario runs and feed the same risk statistics.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuepulse.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, ceil_div, floor_div, from_micros, micros,
)
from queuepulse.sources.tables import small_side

LIFECYCLE_COLUMNS = ["queue_name", "case_id", "arrival_time", "start_time", "complete_time",
                     "sla_deadline", "complexity", "wait_hours", "service_hours", "late",
                     "escalated"]

PERIOD_HOURS = 8


def _hours_between(later, earlier):
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def case_lifecycle(events: DataFrame) -> DataFrame:
    """One row per (queue, case) with an ARRIVE: first arrival, start and completion.

    A single aggregate keyed by (queue, case) replaces the self-joins of a
    per-event-type formulation; it has a map-side partial step.
    """
    t = F.col("event_time")
    typ = F.col("event_type")
    arrive = typ == "ARRIVE"
    agg = events.groupBy("queue_name", "case_id").agg(
        F.min(F.when(arrive, t)).alias("arrival_time"),
        F.min(F.when(typ == "START", t)).alias("start_time"),
        F.min(F.when(typ == "COMPLETE", t)).alias("complete_time"),
        F.min(F.when(arrive, F.col("sla_deadline"))).alias("sla_deadline"),
        # Earliest arrival; at equal times a recorded complexity wins, then the smallest.
        F.min(F.when(arrive, F.struct(t.alias("t"), F.col("complexity").isNull().alias("n"),
                                      F.col("complexity").alias("c"))))
        .alias("first_arrival"),
        F.max(F.when(typ == "ESCALATE", True).otherwise(False)).alias("escalated"),
    )
    return (agg.where(F.col("arrival_time").isNotNull())
            .select("queue_name", "case_id", "arrival_time", "start_time", "complete_time",
                    "sla_deadline", F.col("first_arrival.c").alias("complexity"),
                    _hours_between("start_time", "arrival_time").alias("wait_hours"),
                    _hours_between("complete_time", "start_time").alias("service_hours"),
                    (F.col("complete_time") > F.col("sla_deadline")).alias("late"),
                    "escalated"))


def open_cases(events: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Cases with an ARRIVE in ``[start, end]`` (epoch micros) and no COMPLETE in it, per queue."""
    t = micros("event_time")
    inside = events.where((t >= F.lit(start_us)) & (t <= F.lit(end_us)))
    flags = inside.groupBy("queue_name", "case_id").agg(
        F.max((F.col("event_type") == "ARRIVE").cast("int")).alias("arrived"),
        F.max((F.col("event_type") == "COMPLETE").cast("int")).alias("completed"))
    return (flags.where((F.col("arrived") == 1) & (F.col("completed") == 0))
            .select("queue_name", "case_id"))


def _peak_open(intervals: DataFrame, keys: list[str], bucket_micros: int = MICROS_PER_MINUTE
               ) -> DataFrame:
    """Largest number of simultaneously open intervals per key (completions first at ties).

    ``intervals`` has ``keys, open_us, close_us``.  The prefix maximum is computed
    in two levels: within time buckets (small window partitions) and then across
    buckets with an offset from a running sum of bucket totals, so a hot key is
    spread over many tasks.
    """
    pts = intervals.select(*keys, F.explode(F.array(
        F.struct(F.col("open_us").alias("x"), F.lit(1).alias("kind"), F.lit(1).alias("d")),
        F.struct(F.col("close_us").alias("x"), F.lit(0).alias("kind"), F.lit(-1).alias("d")),
    )).alias("pt")).select(*keys, "pt.*")
    # one row per key, time and kind: completions (kind 0) sort first at equal times
    pts = pts.groupBy(*keys, "x", "kind").agg(F.sum("d").alias("d"))
    pts = pts.withColumn("b", floor_div(F.col("x"), bucket_micros))
    inner = Window.partitionBy(*keys, "b").orderBy("x", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = (pts.withColumn("run", F.sum("d").over(inner))
                  .groupBy(*keys, "b").agg(F.max("run").alias("peak"), F.sum("d").alias("tot")))
    across = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    return (per_bucket.withColumn("off", F.coalesce(F.sum("tot").over(across), F.lit(0)))
            .groupBy(*keys).agg(F.max(F.col("off") + F.col("peak")).alias("peak_wip")))


def period_kpis(cases: DataFrame, queues: DataFrame, period_hours: int = PERIOD_HOURS,
                keys: tuple[str, ...] = ("queue_name",)) -> DataFrame:
    """KPIs per queue and recorded period, shaped like one simulation run per period.

    ``keys`` name the columns that tell queues apart, such as a scenario beside the name.
    """
    p_us = period_hours * MICROS_PER_HOUR
    conf = small_side(queues.select(*keys, "default_agents"))
    c = (cases.withColumn("p", floor_div(micros("arrival_time"), p_us))
         .withColumn("end_us", (F.col("p") + 1) * F.lit(p_us))
         .withColumn("a_us", micros("arrival_time"))
         .withColumn("c_us", micros("complete_time")))
    done = F.col("c_us") < F.col("end_us")
    breached = done & (F.col("complete_time") > F.col("sla_deadline"))
    started = micros("start_time") < F.col("end_us")
    base = c.groupBy(*keys, "p").agg(
        F.count(F.lit(1)).alias("total_arrivals"),
        F.count(F.when(done, 1)).alias("total_completed"),
        F.count(F.when(breached, 1)).alias("total_breached"),
        F.count(F.when(F.col("late"), 1)).alias("late_cases"),
        F.avg(F.when(started, F.col("wait_hours"))).alias("avg_wait"),
        F.percentile(F.when(started, F.col("wait_hours")), F.lit(0.95)).alias("p95_wait"),
        F.sum(F.when(done, F.col("service_hours"))).alias("service"),
    )
    close = F.when(F.col("c_us").isNull() | (F.col("c_us") > F.col("end_us")), F.col("end_us")) \
        .otherwise(F.col("c_us"))
    intervals = (c.select(*keys, "p", F.col("a_us").alias("open_us"), close.alias("close_us"))
                 .where(F.col("close_us") > F.col("open_us")))
    peak = _peak_open(intervals, [*keys, "p"])
    cap = F.col("default_agents") * F.lit(float(period_hours))
    br = F.col("total_breached") / F.greatest(F.lit(1), F.col("total_arrivals"))
    return (base.join(peak, [*keys, "p"], "left").join(conf, list(keys), "left")
            .select(*keys,
                    from_micros(F.col("p") * F.lit(p_us)).alias("period_start"),
                    "total_arrivals", "total_completed", "total_breached",
                    br.alias("breach_rate"), (F.lit(1.0) - br).alias("sla_compliance_rate"),
                    (F.col("late_cases") / F.col("total_arrivals")).alias("eventual_breach_rate"),
                    F.coalesce("avg_wait", F.lit(0.0)).alias("avg_wait_time_hours"),
                    F.coalesce("p95_wait", F.lit(0.0)).alias("p95_wait_time_hours"),
                    F.coalesce("peak_wip", F.lit(0)).cast("long").alias("peak_wip"),
                    F.when(cap > 0, F.least(F.lit(1.0), F.coalesce("service", F.lit(0.0)) / cap))
                    .otherwise(F.lit(0.0)).alias("utilization"),
                    (F.col("total_completed") / F.lit(float(period_hours)))
                    .alias("throughput_per_hour")))


_TIMELINE = ["wip", "in_service", "cum_completed", "cum_breached", "arrivals", "completions",
             "breaches"]


def queue_timeline(cases: DataFrame, step_minutes: int = 1) -> DataFrame:
    """Per queue and tick: open, in service, waiting, cumulative completions and breaches.

    Each case contributes start/end deltas of tick runs; the sums per (queue,
    tick) are pre-aggregated map-side and a running sum over the tick grid turns
    them into levels.
    """
    step = step_minutes * MICROS_PER_MINUTE
    c = cases.select("queue_name", micros("arrival_time").alias("a"),
                     micros("start_time").alias("s"), micros("complete_time").alias("c"),
                     (F.col("complete_time") > F.col("sla_deadline")).alias("late"))
    bounds = c.groupBy("queue_name").agg(
        floor_div(F.min("a"), step).alias("first"),
        floor_div(F.greatest(F.max("a"), F.max("s"), F.max("c")), step).alias("last"))

    def up(x):
        return ceil_div(x, step)

    def d(tick, **vals):
        return F.struct(tick.cast("long").alias("tick"),
                        *[F.lit(vals.get(m, 0)).cast("long").alias(m) for m in _TIMELINE])

    a, s, cc = F.col("a"), F.col("s"), F.col("c")
    in_start = up(F.greatest(a, s))
    deltas = F.filter(F.array(
        d(up(a), wip=1, arrivals=1),
        F.when(cc.isNotNull(), d(F.greatest(up(cc), up(a)), wip=-1)),
        F.when(s.isNotNull() & (cc.isNull() | (up(cc) > in_start)), d(in_start, in_service=1)),
        F.when(s.isNotNull() & cc.isNotNull() & (up(cc) > in_start), d(up(cc), in_service=-1)),
        F.when(cc.isNotNull(), d(up(cc), cum_completed=1, completions=1)),
        F.when(cc.isNotNull() & F.col("late"), d(up(cc), cum_breached=1, breaches=1)),
    ), lambda e: e.isNotNull())
    rows = c.select("queue_name", F.explode(deltas).alias("dl")).select("queue_name", "dl.*")
    grid = bounds.select("queue_name", F.explode(F.sequence("first", "last")).alias("tick"))
    zero = grid.select("queue_name", "tick", *[F.lit(0).cast("long").alias(m) for m in _TIMELINE])
    # What completed before the first arrival counts in the running totals only.
    early = F.col("tick") < F.col("first")
    inside = [F.when(early, F.lit(0)).otherwise(F.col(m)).alias(m) if m in ("completions", "breaches") else F.col(m)
              for m in _TIMELINE]
    sums = (rows.join(bounds, "queue_name").where(F.col("tick") <= F.col("last"))
            .select("queue_name", F.greatest("tick", "first").alias("tick"), *inside).unionByName(zero)
            .groupBy("queue_name", "tick").agg(*[F.sum(m).alias(m) for m in _TIMELINE]))
    run = Window.partitionBy("queue_name").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    levels = sums.select(
        "queue_name", from_micros(F.col("tick") * F.lit(step)).alias("tick"),
        *[F.sum(m).over(run).alias(m) for m in ("wip", "in_service", "cum_completed",
                                                "cum_breached")],
        "arrivals", "completions", "breaches")
    return levels.select("queue_name", "tick", "wip", "in_service",
                         (F.col("wip") - F.col("in_service")).alias("waiting"),
                         "cum_completed", "cum_breached", "arrivals", "completions", "breaches")


SERVED = ["start_us", "finish_us"]


def serve(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """First come, first served: ``rows`` with ``start_us`` and ``finish_us`` (fractions of microseconds included).

    Rows with equal ``keys`` form one run in ``order``.  Each has the arrival
    ``a_us``, the service time ``svc_us`` and the run's number of ``agents``, who are
    all free when the run starts.  Runs are dealt by a hash of their keys and
    replayed by one pass per partition; a run may span Arrow batches.
    """
    columns = rows.columns

    def run(batches):
        key, free = None, []
        for pdf in batches:
            starts, ends = np.empty(len(pdf)), np.empty(len(pdf))
            for i, (own, agents, arrival, service) in enumerate(zip(
                    zip(*(pdf[k] for k in keys)), pdf["agents"], pdf["a_us"], pdf["svc_us"])):
                if own != key:
                    key, free = own, [float("-inf")] * max(int(agents), 1)
                starts[i] = max(arrival, heapq.heappop(free))
                ends[i] = starts[i] + service
                heapq.heappush(free, ends[i])
            yield pdf[columns].assign(start_us=starts, finish_us=ends)

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", start_us double, finish_us double"
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def replay(cases: DataFrame, staffing: DataFrame, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """FCFS replay of recorded cases per queue, staffing change and period.

    ``staffing`` has ``queue_name, change, agents`` (several changes per queue
    allowed).  A hot queue is spread over its periods (see :func:`serve`).
    """
    p_us = period_hours * MICROS_PER_HOUR
    staffed = small_side(staffing.select("queue_name", F.col("change").cast("int").alias("change"),
                                         F.col("agents").cast("int").alias("agents")))
    rows = (cases.where(F.col("service_hours").isNotNull())
            .join(staffed, "queue_name")
            .select("queue_name", "case_id", "change", "agents",
                    micros("arrival_time").alias("a_us"),
                    (F.col("service_hours") * F.lit(float(MICROS_PER_HOUR))).alias("svc_us"),
                    micros("sla_deadline").alias("d_us"),
                    floor_div(micros("arrival_time"), p_us).alias("period")))
    served = serve(rows, ["queue_name", "change", "period"], ["a_us", "case_id"])
    return served.select(
        "queue_name", "case_id", "change", *[F.bround(F.col(c)).cast("long").alias(c) for c in SERVED],
        ((F.col("start_us") - F.col("a_us")) / F.lit(float(MICROS_PER_HOUR))).alias("wait_hours"),
        F.coalesce(F.col("finish_us") > F.col("d_us"), F.lit(False)).alias("late"))


def restate_waits(cases: DataFrame, agents: DataFrame, period_hours: int = PERIOD_HOURS
                  ) -> DataFrame:
    """Replay recorded cases FCFS with ``agents`` (queue_name, agents) servers per queue.

    Periods of ``period_hours`` from UTC midnight start empty and are
    independent; see :func:`replay`.
    """
    staffing = agents.select("queue_name", F.lit(0).alias("change"), "agents")
    out = replay(cases, staffing, period_hours)
    return out.select("queue_name", "case_id", from_micros("start_us").alias("start_time"),
                      from_micros("finish_us").alias("finish_time"), "wait_hours", "late")
