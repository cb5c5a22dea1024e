"""Jobs over recorded cases: lifecycles, open cases, period KPIs, timelines and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_MINUTE, micros, utc_date
from queuepulse.operators import case_reports
from queuepulse.operators import cases as case_ops
from queuepulse.operators import scenarios as scen
from queuepulse.operators import staffing
from queuepulse.operators.events import EVENT_COLUMNS, unique_events
from queuepulse.operators.publish import event_messages
from queuepulse.plans.common import history_events
from queuepulse.session import cut_lineage, fresh_path, output_path
from queuepulse.sources import tables
from queuepulse.sources.topics import write_messages


def case_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recorded case: arrival, start, completion, waits, service and lateness."""
    return case_ops.case_lifecycle(history_events(spark, folder))


def open_cases(spark: SparkSession, folder: str, start_us: int | None = None,
               end_us: int | None = None) -> DataFrame:
    """Cases that arrived in ``[start, end]`` without completing in it.

    Bounds are epoch microseconds; by default the last 60 minutes up to the
    latest event time.
    """
    events = history_events(spark, folder)
    if end_us is None:
        end_us = events.agg(F.max(micros("event_time"))).first()[0]
        if end_us is None:
            return spark.createDataFrame([], "queue_name string, case_id string")
    if start_us is None:
        start_us = end_us - 60 * MICROS_PER_MINUTE
    return case_ops.open_cases(events, start_us, end_us)


def period_kpis(spark: SparkSession, folder: str, period_hours: int = 8) -> DataFrame:
    """Recorded KPIs per queue and eight-hour period, shaped like scenario runs."""
    cases = case_ops.case_lifecycle(history_events(spark, folder))
    return case_ops.period_kpis(cases, tables.queues(spark, folder), period_hours)


def eventual_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each eight-hour period's arrivals that finished late in the end, per queue."""
    return case_reports.eventual_breach_rate(case_lifecycle(spark, folder))


def agent_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's completed cases, service time, lateness and share of work outside the home queue."""
    return case_reports.agent_workload(case_lifecycle(spark, folder), tables.case_events(spark, folder),
                                       tables.read_table(spark, folder, "agents"), tables.queues(spark, folder))


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How often a missed deadline followed an alert within its horizon, and how soon alerts were acknowledged."""
    latest = tables.case_events(spark, folder).agg(F.max(micros("event_time"))).first()[0]
    return case_reports.alert_outcomes(tables.read_table(spark, folder, "alert_log"), case_lifecycle(spark, folder), latest)


def measure_queue_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rate, case mix and service time of each queue, measured from recorded cases."""
    return case_reports.queue_parameters(cut_lineage(case_lifecycle(spark, folder)), tables.queues(spark, folder))


def queue_timeline(spark: SparkSession, folder: str, step_minutes: int = 1) -> DataFrame:
    """Minute-by-minute open, in-service and waiting counts and cumulative outcomes per queue."""
    return case_ops.queue_timeline(case_ops.case_lifecycle(history_events(spark, folder)),
                                   step_minutes)


def restate_waits(spark: SparkSession, folder: str, agents: DataFrame | None = None) -> DataFrame:
    """FCFS replay of each queue's recorded cases with ``agents`` servers (default staffing)."""
    queues = tables.queues(spark, folder)
    staffing = agents if agents is not None else queues.select(
        "queue_name", F.col("default_agents").alias("agents"))
    cases = case_ops.case_lifecycle(history_events(spark, folder))
    return case_ops.restate_waits(cases, staffing)


def _scenario_names(spark: SparkSession, folder: str) -> list[str]:
    changes = tables.read_table(spark, folder, "scenario_changes")
    return [r[0] for r in changes.select("scenario_name").distinct().collect()]


def apply_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Queue parameters of every scenario after applying its ordered changes."""
    queues = tables.queues(spark, folder)
    changes = tables.read_table(spark, folder, "scenario_changes")
    return scen.apply_scenarios(queues, changes, _scenario_names(spark, folder))


def scenario_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded cases restated under each scenario's volume, deadline and service time."""
    cases = case_ops.case_lifecycle(history_events(spark, folder))
    return scen.scenario_cases(cases, apply_scenarios(spark, folder), tables.queues(spark, folder))


def replay_scenarios(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """KPIs of every scenario, queue and period from a replay of the recorded cases.

    Under ``out_dir`` they are also written as the table ``scenario_runs``, so the
    risk report can be run on that folder.
    """
    out_dir = (out_dir or fresh_path(spark, "scenario-replay")).rstrip("/")
    cases = cut_lineage(case_ops.case_lifecycle(history_events(spark, folder)))
    kpis = scen.replay_scenarios(cases, apply_scenarios(spark, folder), tables.queues(spark, folder))
    kpis.write.mode("overwrite").parquet(f"{out_dir}/scenario_kpis")
    kpis = spark.read.parquet(f"{out_dir}/scenario_kpis")
    scen.as_runs(kpis).write.mode("overwrite").parquet(f"{out_dir}/scenario_runs.parquet")
    return kpis


def staffing_moves(spark: SparkSession, folder: str, budget: int = 3) -> DataFrame:
    """Every valid staffing change plan across queues within the absolute change budget."""
    return scen.staffing_moves(tables.queues(spark, folder), budget)


def archive_event_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The event history written once per event id, partitioned by UTC event date.

    Repeats keep their earliest ingestion.  The write replaces the whole table,
    so a rerun never appends.
    """
    cols = [c for c in EVENT_COLUMNS]
    unique = unique_events(tables.case_events(spark, folder).select(*cols), cols)
    path = output_path(spark, "case_event_archive", out_dir)
    (unique.select(*cols, utc_date("event_time").alias("event_date"))
     .write.mode("overwrite").partitionBy("event_date").parquet(path))
    return spark.read.parquet(path).select(*cols, "event_date")


def publish_event_history(spark: SparkSession, folder: str, format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """The recorded events as keyed messages, written to a topic or to files.

    ``format`` and ``options`` name the sink as for
    :func:`queuepulse.sources.topics.write_messages`; by default it is a new folder.
    """
    messages = event_messages(archive_event_log(spark, folder, fresh_path(spark, "event-archive")))
    write_messages(messages, format, options or {"path": fresh_path(spark, "event-topic")})
    return messages


def best_staffing_plan(spark: SparkSession, folder: str, budget: int = 3) -> DataFrame:
    """Best staffing plan per pool of queues from replays of recorded cases under each change."""
    queues = tables.read_table(spark, folder, "work_queues")
    cases = case_ops.case_lifecycle(history_events(spark, folder)).persist()
    changes = staffing.allowed_changes(queues).persist()
    kpis = staffing.move_kpis(cases, changes, queues).persist()
    plans = staffing.pool_plans(changes, budget)
    scored = staffing.score_pool_plans(plans, kpis, changes, queues)
    return staffing.best_plans(scored)


# Reference SQL (DuckDB dialect) stating what the case-level queries return.
CLEAN_EVENTS_SQL = """
raw AS (
    SELECT event_id, trim(case_id) AS case_id, trim(queue_name) AS queue_name, event_type,
           event_time, complexity, sla_deadline,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, case_id NULLS FIRST,
               queue_name NULLS FIRST, event_type NULLS FIRST, event_time NULLS FIRST,
               complexity NULLS FIRST, sla_deadline NULLS FIRST) AS rn
    FROM case_event_log),
e AS (SELECT * FROM raw WHERE rn = 1 AND queue_name IN (SELECT queue_name FROM work_queues))
"""

CASE_LIFECYCLE_SQL = f"""
WITH {CLEAN_EVENTS_SQL},
c AS (
    SELECT queue_name, case_id,
           min(event_time) FILTER (WHERE event_type = 'ARRIVE') AS arrival_time,
           min(event_time) FILTER (WHERE event_type = 'START') AS start_time,
           min(event_time) FILTER (WHERE event_type = 'COMPLETE') AS complete_time,
           min(sla_deadline) FILTER (WHERE event_type = 'ARRIVE') AS sla_deadline,
           (min(struct_pack(t := event_time, n := complexity IS NULL, c := complexity))
               FILTER (WHERE event_type = 'ARRIVE')).c AS complexity,
           coalesce(bool_or(event_type = 'ESCALATE'), false) AS escalated
    FROM e GROUP BY queue_name, case_id)
SELECT queue_name, case_id, arrival_time, start_time, complete_time, sla_deadline, complexity,
       (epoch_us(start_time) - epoch_us(arrival_time)) / 3600000000.0 AS wait_hours,
       (epoch_us(complete_time) - epoch_us(start_time)) / 3600000000.0 AS service_hours,
       complete_time > sla_deadline AS late, escalated
FROM c WHERE arrival_time IS NOT NULL
"""

OPEN_CASES_SQL = f"""
WITH {CLEAN_EVENTS_SQL},
b AS (SELECT max(epoch_us(event_time)) AS hi FROM e),
w AS (SELECT e.* FROM e, b WHERE epoch_us(event_time) BETWEEN hi - 3600000000 AND hi)
SELECT queue_name, case_id FROM w GROUP BY queue_name, case_id
HAVING bool_or(event_type = 'ARRIVE') AND NOT bool_or(event_type = 'COMPLETE')
"""

EVENTUAL_BREACH_RATE_SQL = f"""
WITH cases AS ({CASE_LIFECYCLE_SQL})
SELECT queue_name, to_timestamp(epoch_us(arrival_time) // 28800000000 * 28800) AS period_start, count(*) AS total_arrivals,
       count(*) FILTER (WHERE late) AS late_completed, count(*) FILTER (WHERE late) / count(*) AS eventual_breach_rate
FROM cases GROUP BY 1, 2
"""

AGENT_WORKLOAD_SQL = f"""
WITH cases AS ({CASE_LIFECYCLE_SQL}),
done AS (SELECT DISTINCT trim(queue_name) AS queue_name, trim(case_id) AS case_id, assigned_agent
         FROM case_event_log WHERE event_type = 'COMPLETE'),
work AS (SELECT * FROM cases JOIN done USING (queue_name, case_id) WHERE complete_time IS NOT NULL)
SELECT a.agent_id, a.is_active, count(w.case_id) AS completed, avg(w.service_hours) AS mean_service_hours,
       avg(CAST(w.late AS INT)) AS late_rate, avg(CAST(w.queue_name <> q.queue_name AS INT)) AS away_rate
FROM agents a LEFT JOIN work_queues q USING (queue_id) LEFT JOIN work w ON w.assigned_agent = a.agent_id
GROUP BY a.agent_id, a.is_active
"""

ALERT_OUTCOMES_SQL = f"""
WITH cases AS ({CASE_LIFECYCLE_SQL}),
missed AS (SELECT queue_name, sla_deadline FROM cases WHERE complete_time IS NULL OR complete_time > sla_deadline),
rated AS (
    SELECT *, EXISTS (SELECT 1 FROM missed m WHERE m.queue_name = a.queue_name AND m.sla_deadline > a.triggered_at
                      AND m.sla_deadline <= a.triggered_at + a.horizon_hours * INTERVAL 1 HOUR) AS hit
    FROM alert_log a
    WHERE triggered_at + horizon_hours * INTERVAL 1 HOUR <= (SELECT max(event_time) FROM case_event_log))
SELECT alert_level, horizon_hours, count(*) AS alerts, count(*) FILTER (WHERE hit) AS followed,
       count(*) FILTER (WHERE hit) / count(*) AS precision, count(*) FILTER (WHERE is_acknowledged) AS acknowledged,
       median((epoch_us(acknowledged_at) - epoch_us(triggered_at)) / 60000000.0) FILTER (WHERE is_acknowledged) AS median_ack_minutes
FROM rated GROUP BY alert_level, horizon_hours
"""

QUEUE_PARAMETERS_SQL = f"""
WITH cases AS ({CASE_LIFECYCLE_SQL}),
span AS (SELECT (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 3600000000.0 AS hours FROM cases),
weights(complexity, weight) AS (VALUES ('LOW', 0.7), ('MEDIUM', 1.0), ('HIGH', 1.8)),
scaled AS (SELECT queue_name, case_id, w.complexity,
                  CASE WHEN service_hours > 0 THEN ln(service_hours * 60 / w.weight) END AS s
           FROM cases LEFT JOIN weights w USING (complexity))
SELECT q.queue_name, count(s.case_id) AS cases, count(s.case_id) / nullif(any_value(hours), 0) AS arrival_rate,
       count(*) FILTER (WHERE complexity = 'LOW') / nullif(count(complexity), 0) AS low_share,
       count(*) FILTER (WHERE complexity = 'MEDIUM') / nullif(count(complexity), 0) AS medium_share,
       count(*) FILTER (WHERE complexity = 'HIGH') / nullif(count(complexity), 0) AS high_share,
       exp(avg(CASE WHEN complexity IS NOT NULL THEN s END)) AS service_minutes,
       CASE count(CASE WHEN complexity IS NOT NULL THEN s END) WHEN 0 THEN NULL WHEN 1 THEN 0
            ELSE stddev_samp(CASE WHEN complexity IS NOT NULL THEN s END) END AS service_log_sd
FROM work_queues q CROSS JOIN span LEFT JOIN scaled s USING (queue_name) GROUP BY q.queue_name
"""
