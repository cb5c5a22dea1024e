"""Case-level and time-series queries against their reference SQL."""

import os

import pytest

from queuepulse.plans import case_jobs, snapshot_jobs
from tests.conftest import assert_same, duck_for

CASES = [
    (case_jobs.case_lifecycle, case_jobs.CASE_LIFECYCLE_SQL, ["queue_name", "case_id"]),
    (case_jobs.open_cases, case_jobs.OPEN_CASES_SQL, ["queue_name", "case_id"]),
    (snapshot_jobs.horizon_targets, snapshot_jobs.HORIZON_TARGETS_SQL,
     ["queue_name", "snapshot_time"]),
    (snapshot_jobs.temporal_split, snapshot_jobs.TEMPORAL_SPLIT_SQL, ["queue_name", "snapshot_time"]),
    (snapshot_jobs.walk_forward_folds, snapshot_jobs.WALK_FORWARD_FOLDS_SQL,
     ["queue_name", "fold", "snapshot_time"]),
    (snapshot_jobs.label_profile, snapshot_jobs.LABEL_PROFILE_SQL, ["queue_name"]),
    (snapshot_jobs.label_difficulty, snapshot_jobs.LABEL_DIFFICULTY_SQL, ["queue_name", "snapshot_time"]),
    (case_jobs.eventual_breach_rate, case_jobs.EVENTUAL_BREACH_RATE_SQL, ["queue_name", "period_start"]),
    (case_jobs.agent_workload, case_jobs.AGENT_WORKLOAD_SQL, ["agent_id"]),
    (case_jobs.alert_outcomes, case_jobs.ALERT_OUTCOMES_SQL, ["alert_level", "horizon_hours"]),
    (case_jobs.measure_queue_parameters, case_jobs.QUEUE_PARAMETERS_SQL, ["queue_name"]),
    (snapshot_jobs.training_rows, snapshot_jobs.TRAINING_ROWS_SQL, ["queue_name", "snapshot_time"]),
]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, which, job, sql, keys):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck_for(folder).execute(sql).df(), keys)
