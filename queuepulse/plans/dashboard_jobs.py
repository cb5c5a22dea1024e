"""Jobs behind the operations dashboard: queue states, predictions, alerts and advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuepulse.functions.columns import MICROS_PER_HOUR, micros
from queuepulse.operators import dashboard as dash
from queuepulse.operators import narrative, policy, risk, timeseries
from queuepulse.operators.evaluation import unique_predictions
from queuepulse.plans.common import snapshots
from queuepulse.session import fresh_path, is_folder, output_path
from queuepulse.sources import tables


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return tables.queue_states(spark, folder)


def queue_status(spark: SparkSession, folder: str) -> DataFrame:
    """healthy, warning or critical per dashboard state by its breach rate."""
    return dash.with_status(_states(spark, folder)).select("state_id", "status")


def stress_score(spark: SparkSession, folder: str) -> DataFrame:
    """Operational stress score and level per dashboard state."""
    return dash.with_stress(_states(spark, folder)).select("state_id", "score", "level")


def scale_state(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-value unit-interval vector of each dashboard state."""
    s = _states(spark, folder)
    return s.select("state_id", dash.scaled_vector(s).alias("features"))


def queue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """improving, degrading or stable per state against the queue's previous state."""
    return dash.with_trend(_states(spark, folder)).select("state_id", "queue_name", "trend")


def queue_state_summary(spark: SparkSession, folder: str, last_n: int = 5) -> DataFrame:
    """Mean of each queue's most recent states."""
    return dash.state_summary(_states(spark, folder), last_n)


def recent_history(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """The last ``n`` states per queue, newest first."""
    recent = dash.last_n(_states(spark, folder), n)
    return recent.select("queue_name", F.col("pos").cast("int").alias("pos"), "state_id",
                         "observed_at", "wip", "breach_rate")


def staffing_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Add, remove or hold per queue from its latest state, with the overall verdict."""
    latest = dash.latest_states(_states(spark, folder))
    return dash.staffing_rule(latest).select("queue_name", "change", "action", "overall")


def breach_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated breach reduction of the rule-based staffing changes."""
    return dash.breach_reduction(dash.staffing_rule(dash.latest_states(_states(spark, folder))))


def operations_view(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The operations dashboard table, rewritten on each refresh and read back."""
    path = output_path(spark, "operations_view", out_dir)
    dash.operations_view(_states(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _latest_time(df: DataFrame, column: str) -> int | None:
    """The largest value of a timestamp column as epoch micros (one aggregate row)."""
    return df.agg(F.max(micros(column))).first()[0]


def latest_predictions(spark: SparkSession, folder: str, as_of_us: int | None = None,
                       ttl_hours: float = 1.0) -> DataFrame:
    """Newest unexpired prediction per queue and horizon as of a time (default: the latest)."""
    preds = tables.prediction_log(spark, folder)
    as_of = as_of_us if as_of_us is not None else _latest_time(preds, "predicted_at")
    if as_of is None:
        as_of = 0
    return dash.latest_predictions(preds, as_of, int(ttl_hours * MICROS_PER_HOUR))


def top_alerts(spark: SparkSession, folder: str, as_of_us: int | None = None,
               ttl_hours: float = 1.0, n: int = 20) -> DataFrame:
    """The highest-probability active alerts as of a time (default: the latest alert)."""
    alerts = tables.read_table(spark, folder, "alert_log")
    as_of = as_of_us if as_of_us is not None else _latest_time(alerts, "triggered_at")
    if as_of is None:
        as_of = 0
    return dash.top_alerts(alerts, as_of, int(ttl_hours * MICROS_PER_HOUR), n)


def breach_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Alerts raised from logged predictions at or above the medium level.

    They are also appended to the alert history, keyed by prediction id: a rerun
    adds only the alerts that the history does not have yet.
    """
    path, run = output_path(spark, "alert_history", out_dir), fresh_path(spark, "alerts")
    dash.breach_alerts(unique_predictions(tables.prediction_log(spark, folder))).write.parquet(run)
    alerts = new = spark.read.parquet(run)
    if is_folder(spark, path):
        new = alerts.join(spark.read.parquet(path).select("prediction_id"), "prediction_id", "left_anti")
    new.write.mode("append").parquet(path)
    return alerts


def top_factors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each logged prediction's strongest attributions with rank and direction."""
    return dash.top_factors(unique_predictions(tables.prediction_log(spark, folder)), k)


def feature_importance(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Features ranked by mean absolute attribution per model version."""
    return dash.feature_importance(unique_predictions(tables.prediction_log(spark, folder)), k)


def check_snapshot_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and state rows that break value-range rules, with the rules broken."""
    preds = unique_predictions(tables.prediction_log(spark, folder))
    return dash.range_violations(preds, _states(spark, folder).dropDuplicates(["state_id"]))


# Reference SQL (DuckDB dialect) stating what the dashboard queries return.
QUEUE_STATUS_SQL = """
SELECT state_id, CASE WHEN breach_rate > 0.20 THEN 'critical' WHEN breach_rate > 0.10 THEN 'warning'
                      ELSE 'healthy' END AS status
FROM queue_states
"""

STRESS_SCORE_SQL = """
WITH s AS (
  SELECT state_id, 0.4 * least(1.0, breach_rate / 0.3)
         + 0.4 * least(1.0, greatest(0.0, utilization - 0.7) / 0.3)
         + 0.2 * least(1.0, avg_wait_hours / 4.0) AS score
  FROM queue_states)
SELECT state_id, score, CASE WHEN score > 0.7 THEN 'high' WHEN score > 0.4 THEN 'medium'
                             WHEN score > 0.2 THEN 'low' ELSE 'normal' END AS level
FROM s
"""

QUEUE_TREND_SQL = """
WITH s AS (
  SELECT state_id, queue_name, breach_rate - lag(breach_rate) OVER (
           PARTITION BY queue_name ORDER BY observed_at, state_id) AS d
  FROM queue_states)
SELECT state_id, queue_name, CASE WHEN d < -0.01 THEN 'improving' WHEN d > 0.01 THEN 'degrading'
                                  ELSE 'stable' END AS trend
FROM s
"""

RECENT_HISTORY_SQL = """
WITH s AS (
  SELECT queue_name, CAST(row_number() OVER (PARTITION BY queue_name
           ORDER BY observed_at DESC, state_id DESC) AS INTEGER) AS pos,
         state_id, observed_at, wip, breach_rate
  FROM queue_states)
SELECT * FROM s WHERE pos <= 12
"""

QUEUE_STATE_SUMMARY_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY queue_name ORDER BY observed_at DESC, state_id DESC) AS pos
  FROM queue_states)
SELECT queue_name, count(*) AS states, avg(breach_rate) AS breach_rate, avg(utilization) AS utilization,
       avg(avg_wait_hours) AS avg_wait_hours, avg(throughput) AS throughput,
       CAST(floor(avg(wip)) AS BIGINT) AS wip
FROM s WHERE pos <= 5 GROUP BY queue_name
"""

STAFFING_RULE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY queue_name
                   ORDER BY observed_at DESC, state_id DESC) AS pos FROM queue_states) WHERE pos = 1),
c AS (
  SELECT queue_name, CAST(CASE WHEN breach_rate > 0.15 THEN 1 WHEN utilization < 0.5 THEN -1 ELSE 0 END
                          AS INTEGER) AS change
  FROM latest)
SELECT queue_name, change,
       CASE WHEN change > 0 THEN 'add' WHEN change < 0 THEN 'remove' ELSE 'hold' END AS action,
       CASE WHEN max(abs(change)) OVER () > 0 THEN 'action_required' ELSE 'optimal' END AS overall
FROM c
"""

TOP_FACTORS_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) prediction_id, shap_values FROM prediction_log),
e AS (
  SELECT prediction_id, unnest(map_keys(shap_values)) AS feature,
         unnest(map_values(shap_values)) AS attribution
  FROM p WHERE shap_values IS NOT NULL),
r AS (
  SELECT prediction_id, CAST(row_number() OVER (PARTITION BY prediction_id
           ORDER BY abs(attribution) DESC, feature) AS INTEGER) AS rank, feature, attribution
  FROM e)
SELECT prediction_id, rank, feature, attribution,
       CASE WHEN attribution > 0 THEN 'increases' ELSE 'decreases' END AS direction
FROM r WHERE rank <= 5
"""

FEATURE_IMPORTANCE_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log WHERE shap_values IS NOT NULL),
n AS (SELECT model_version, count(*) AS n FROM p GROUP BY model_version),
e AS (
  SELECT model_version, unnest(map_keys(shap_values)) AS feature,
         unnest(map_values(shap_values)) AS v
  FROM p),
m AS (
  SELECT e.model_version, feature, sum(abs(v)) / any_value(n.n) AS mean_abs
  FROM e JOIN n USING (model_version) GROUP BY e.model_version, feature),
r AS (
  SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version
           ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank, feature, mean_abs,
         mean_abs / sum(mean_abs) OVER (PARTITION BY model_version) AS share
  FROM m)
SELECT * FROM r WHERE rank <= 5
"""

LATEST_PREDICTIONS_SQL = """
WITH b AS (SELECT max(predicted_at) AS as_of FROM prediction_log),
live AS (
  SELECT p.* FROM prediction_log p, b
  WHERE p.predicted_at > b.as_of - INTERVAL 1 HOUR AND p.predicted_at <= b.as_of),
r AS (
  SELECT *, row_number() OVER (PARTITION BY queue_name, horizon_hours
                               ORDER BY predicted_at DESC, prediction_id DESC) AS pos
  FROM live)
SELECT queue_name, CAST(horizon_hours AS INTEGER) AS horizon_hours, prediction_id, predicted_at,
       breach_probability
FROM r WHERE pos = 1
"""

CHECK_SNAPSHOT_RANGES_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
pr AS (
  SELECT 'prediction_log' AS source_table, CAST(prediction_id AS VARCHAR) AS row_id,
         list_sort(list_filter([
           CASE WHEN (breach_probability IS NOT NULL AND (isnan(breach_probability)
                      OR breach_probability < 0 OR breach_probability > 1))
                  OR (breach_probability_calibrated IS NOT NULL AND (isnan(breach_probability_calibrated)
                      OR breach_probability_calibrated < 0 OR breach_probability_calibrated > 1))
                THEN 'prob_range' END,
           CASE WHEN horizon_hours NOT IN (1, 2, 4) THEN 'horizon_value' END,
           CASE WHEN volume_forecast < 0 THEN 'count_negative' END], lambda x: x IS NOT NULL))
           AS broken_rules
  FROM p),
st AS (
  SELECT 'queue_states' AS source_table, CAST(state_id AS VARCHAR) AS row_id,
         list_sort(list_filter([
           CASE WHEN wip < 0 OR agents < 0 OR throughput < 0 OR arrivals_per_hour < 0
                THEN 'count_negative' END,
           CASE WHEN utilization < 0 OR utilization > 1 OR breach_rate < 0 OR breach_rate > 1
                  OR breach_prob_1h < 0 OR breach_prob_1h > 1 OR breach_prob_4h < 0 OR breach_prob_4h > 1
                THEN 'rate_range' END,
           CASE WHEN sla_hours <= 0 THEN 'sla_positive' END], lambda x: x IS NOT NULL)) AS broken_rules
  FROM queue_states)
SELECT * FROM (SELECT * FROM pr UNION ALL SELECT * FROM st) WHERE len(broken_rules) > 0
"""


def policy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Staffing decision scores per episode (recorded run), summarised per scenario."""
    runs = risk.unique_runs(tables.scenario_runs(spark, folder))
    return policy.policy_summary(policy.step_scores(runs))


def advice_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text recommendations for the risk report and the rule-based staffing advice."""
    r = risk.unique_runs(tables.scenario_runs(spark, folder))
    tail = risk.tail_risk(r, risk.rank_scenarios(r))
    advice = dash.staffing_rule(dash.latest_states(_states(spark, folder)))
    return narrative.risk_advice(tail).unionByName(narrative.staffing_advice(advice))


def explain_text(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """A short explanation per logged prediction naming its strongest drivers in their units."""
    preds = unique_predictions(tables.prediction_log(spark, folder)).withColumn(
        "top", dash.top_entries(F.col("shap_values"), k))
    values = timeseries.training_features(snapshots(spark, folder))
    return narrative.explanation(preds, values, k)
