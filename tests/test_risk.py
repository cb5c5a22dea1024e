import numpy as np
import pandas as pd
import pytest

from conftest import assert_same, duck_for
from queuepulse.operators import risk
from queuepulse.plans import risk_jobs


# Sums taken in a different order can land a mean on the other side of a rounding
# midpoint, so rounded values may differ by one unit in their last decimal.
@pytest.mark.parametrize("name,keys,atol", [
    ("value_at_risk", ["scenario_name", "queue_name"], 1e-9),
    ("risk_table", ["scenario_name", "queue_name"], 1e-9),
    ("rank_scenarios", ["scenario_name"], 1e-12),
    ("risk_distribution", ["scenario_name", "queue_name", "metric"], 1.01e-6),
])
def test_risk_queries_match_sql(spark, sf001, name, keys, atol):
    sql = getattr(risk_jobs, f"{name.upper()}_SQL")
    expected = duck_for(sf001).execute(sql).df()
    assert_same(getattr(risk_jobs, name)(spark, sf001), expected, keys, rtol=0, atol=atol)


def _mann_whitney_p(x, y):
    """Two-sided normal-approximation p-value with mid-ranks and tie correction, by brute force."""
    pooled = np.concatenate([x, y])
    ranks = np.array([(pooled < v).sum() + ((pooled == v).sum() + 1) / 2 for v in pooled])
    n1, n2 = len(x), len(y)
    n = n1 + n2
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(pooled, return_counts=True)
    var = n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1)))
    if var <= 0:
        return 1.0
    import math
    return min(1.0, math.erfc(abs(u1 - n1 * n2 / 2) / math.sqrt(var) / math.sqrt(2)))


def test_compare_to_baseline_small(spark):
    rng = np.random.default_rng(3)
    rows = []
    run = 0
    for scen, shift in [("baseline", 0.0), ("worse", 0.2), ("same", 0.0), ("few", 0.0)]:
        count = 3 if scen == "few" else 8
        for i in range(count):
            run += 1
            b = float(np.round(rng.uniform(0, 0.3) + shift, 2))  # rounded to force ties
            rows.append((run, scen, "q1", b, 1.0 - b, 0.5, 1.0 - b))
    rows.append(rows[0])  # an exact copy counts once
    df = spark.createDataFrame(rows, "run_id long, scenario_name string, queue_name string, "
                                     "breach_rate double, sla_compliance_rate double, "
                                     "avg_wait_time_hours double, x double")
    got = risk.compare_to_baseline(risk.unique_runs(df)).toPandas()
    assert set(got["scenario_name"]) == {"worse", "same"}
    pdf = pd.DataFrame(rows[:-1], columns=["run_id", "s", "q", "b", "c", "w", "x"])
    base = pdf[pdf.s == "baseline"]
    for _, r in got.iterrows():
        col = {"breach_rate": "b", "sla_compliance_rate": "c", "avg_wait_time_hours": "w"}[r.metric]
        sc = pdf[pdf.s == r.scenario_name]
        assert r.p_value == pytest.approx(_mann_whitney_p(sc[col].values, base[col].values),
                                          rel=1e-9, abs=1e-12)
        assert r.delta == pytest.approx(sc[col].median() - base[col].median())
    worse = got[(got.scenario_name == "worse") & (got.metric == "breach_rate")].iloc[0]
    assert worse.verdict == "WORSE"
    comp = got[(got.scenario_name == "worse") & (got.metric == "sla_compliance_rate")].iloc[0]
    assert comp.verdict == "WORSE"
    tied = got[(got.scenario_name == "same") & (got.metric == "avg_wait_time_hours")].iloc[0]
    assert tied.p_value == 1.0 and tied.verdict == "NEUTRAL"
