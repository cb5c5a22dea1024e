"""Text jobs and the policy summary on the odd tables."""

import os

from queuepulse.plans import dashboard_jobs as dj


def test_explain_text_names_top_drivers(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = dj.explain_text(spark, folder).toPandas()
    preds = dj.unique_predictions(dj.tables.prediction_log(spark, folder)).toPandas()
    assert out["prediction_id"].is_unique and len(out) == len(preds)
    assert out["explanation"].notna().all()
    row = preds[preds["shap_values"].map(lambda m: bool(m))].iloc[0]
    top = sorted(row["shap_values"].items(), key=lambda kv: (-abs(kv[1]), kv[0]))[0][0]
    text = out.set_index("prediction_id").loc[row["prediction_id"], "explanation"]
    assert "Main drivers" in text and f"{abs(row['shap_values'][top]):.3f}" in text


def test_advice_orders_staffing_lines(spark, data_root):
    folder = os.path.join(data_root, "odd")
    adv = dj.advice_text(spark, folder).toPandas()
    staff = adv[adv.section == "staffing"].sort_values("position")["text"].tolist()
    kinds = [0 if t.startswith("Add") else 1 if t.startswith("Remove") else 2 for t in staff]
    assert kinds == sorted(kinds)
    assert len(staff) == dj.staffing_rule(spark, folder).count()


def test_policy_summary_counts_episodes(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = dj.policy_summary(spark, folder).toPandas()
    runs = spark.read.parquet(os.path.join(folder, "scenario_runs.parquet")).dropDuplicates(
        ["run_id", "queue_name", "scenario_name"]).toPandas()
    want = runs.groupby("scenario_name")["run_id"].nunique()
    assert dict(zip(out["scenario_name"], out["episodes"])) == want.to_dict()
    assert (out["min_total"] <= out["mean_total"] + 1e-9).all()
