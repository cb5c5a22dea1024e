"""Reports that follow recorded cases to their end: agents' work, what alerts came to, rates and service times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuepulse.functions.columns import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, complexity_weight_tenths, floor_div, from_micros, micros,
)
from queuepulse.operators.cases import PERIOD_HOURS
from queuepulse.operators.selection import exact_quantiles
from queuepulse.session import cut_lineage
from queuepulse.sources.tables import small_side

COMPLEXITIES = ["LOW", "MEDIUM", "HIGH"]


def eventual_breach_rate(cases: DataFrame, period_hours: int = PERIOD_HOURS) -> DataFrame:
    """Share of each period's arrivals that finished late in the end, however long after the period.

    Open cases and those without a deadline count as arrivals only.
    """
    length = period_hours * MICROS_PER_HOUR
    rates = cases.groupBy("queue_name", floor_div(micros("arrival_time"), length).alias("p")).agg(
        F.count(F.lit(1)).alias("total_arrivals"), F.count_if("late").alias("late_completed"))
    return rates.select("queue_name", from_micros(F.col("p") * F.lit(length)).alias("period_start"), "total_arrivals",
                        "late_completed", (F.col("late_completed") / F.col("total_arrivals")).alias("eventual_breach_rate"))


def agent_workload(cases: DataFrame, log: DataFrame, agents: DataFrame, queues: DataFrame) -> DataFrame:
    """Per agent: completed cases, mean service time, and the shares finished late and away from the home queue.

    A case belongs to every agent whom ``log`` names on one of its completions.
    Agents without cases have a count of 0 and no means.
    """
    done = log.where("event_type = 'COMPLETE' and assigned_agent is not null").select(
        F.trim("queue_name").alias("queue_name"), F.trim("case_id").alias("case_id"), F.col("assigned_agent").alias("agent_id")).distinct()
    home = agents.join(queues.select("queue_id", F.col("queue_name").alias("home")), "queue_id", "left").select(
        "agent_id", "is_active", "home")
    work = (cases.where("complete_time is not null").join(done, ["queue_name", "case_id"])
            .join(small_side(home.drop("is_active")), "agent_id").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("service_hours").alias("mean_service_hours"),
        F.avg(F.col("late").cast("int")).alias("late_rate"),
        F.avg((F.col("queue_name") != F.col("home")).cast("int")).alias("away_rate")))
    return home.join(work, "agent_id", "left").select(
        "agent_id", "is_active", F.coalesce("completed", F.lit(0)).alias("completed"), "mean_service_hours", "late_rate", "away_rate")


def alert_outcomes(alerts: DataFrame, cases: DataFrame, known_until: int) -> DataFrame:
    """Per alert level and horizon: how many alerts a missed deadline followed in time, and how soon they were seen.

    Alerts whose horizon ends after ``known_until`` (epoch microseconds) are left
    out.  Missed deadlines are kept as the first and last one of each queue and hour.
    A horizon covers whole hours, so it reaches the end of its first hour and the
    start of its last one, and these two values tell whether it holds a missed deadline.
    """
    missed = cases.where("sla_deadline is not null and (complete_time is null or complete_time > sla_deadline)").select(
        "queue_name", micros("sla_deadline").alias("d")).groupBy("queue_name", floor_div("d", MICROS_PER_HOUR).alias("hour")).agg(
        F.min("d").alias("first"), F.max("d").alias("last"))
    start = micros("triggered_at")
    rated = alerts.select("alert_id", "queue_name", "alert_level", "horizon_hours", "is_acknowledged", start.alias("start"),
                          (start + F.col("horizon_hours") * F.lit(MICROS_PER_HOUR)).alias("end"),
                          ((micros("acknowledged_at") - start) / F.lit(float(MICROS_PER_MINUTE))).alias("minutes")).where(
        F.col("end") <= F.lit(known_until))
    hours = F.sequence(floor_div("start", MICROS_PER_HOUR), floor_div("end", MICROS_PER_HOUR))
    followed = rated.where("end > start").select("alert_id", "queue_name", "start", "end", F.explode(hours).alias("hour")).join(
        missed, ["queue_name", "hour"]).where("last > start and first <= end").select("alert_id", F.lit(True).alias("hit")).distinct()
    rated = cut_lineage(rated.join(followed, "alert_id", "left"))
    keys = ["alert_level", "horizon_hours"]
    counts = rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.count("hit").alias("followed"),
                                      F.count_if("is_acknowledged").alias("acknowledged"))
    medians = exact_quantiles(rated.where("is_acknowledged"), keys, F.col("minutes"), counts.select(*keys, F.lit(0.5).alias("level")))
    return counts.join(medians, keys, "left").select(
        *keys, "alerts", "followed", (F.col("followed") / F.col("alerts")).alias("precision"), "acknowledged",
        F.col("quantile").alias("median_ack_minutes"))


def queue_parameters(cases: DataFrame, queues: DataFrame) -> DataFrame:
    """Each queue's arrival rate, case mix and service time, measured from its recorded cases.

    Service times are put on the scale of a medium case before the mean and
    spread of their logarithms are taken.
    """
    span = cases.agg(((F.max(micros("arrival_time")) - F.min(micros("arrival_time"))) / F.lit(float(MICROS_PER_HOUR))).alias("hours"))
    known = F.col("complexity").isin(COMPLEXITIES)
    scaled = F.log(F.col("service_hours") * 60 * 10 / complexity_weight_tenths("complexity"))
    measured = cases.groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(known).alias("known"),
        *[F.count_if(F.col("complexity") == c).alias(c) for c in COMPLEXITIES],
        F.avg(F.when(known & (F.col("service_hours") > 0), scaled)).alias("mean"),
        F.stddev_samp(F.when(known & (F.col("service_hours") > 0), scaled)).alias("sd"))
    rows = queues.select("queue_name").join(measured, "queue_name", "left").crossJoin(F.broadcast(span))
    count = F.coalesce("cases", F.lit(0))
    return rows.select(
        "queue_name", count.alias("cases"), F.when(F.col("hours") > 0, count / F.col("hours")).alias("arrival_rate"),
        *[F.when(F.col("known") > 0, F.col(c) / F.col("known")).alias(f"{c.lower()}_share") for c in COMPLEXITIES],
        F.exp("mean").alias("service_minutes"),
        F.when(F.col("mean").isNotNull(), F.coalesce("sd", F.lit(0.0))).alias("service_log_sd"))
