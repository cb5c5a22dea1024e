"""Laws of the window models on the smallest tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuepulse.operators import sequence_models as sm
from queuepulse.operators import timeseries
from queuepulse.plans import model_jobs
from queuepulse.plans.common import snapshots


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flattened_matches_sequences(spark, folder):
    table = timeseries.training_features(snapshots(spark, folder))
    seqs = timeseries.sequences(table).where(F.col("queue_name") == F.lit(
        table.select("queue_name").first()[0]))
    flat = sm.flattened(table).join(seqs, ["queue_name", "snapshot_time"])
    for r in flat.limit(50).collect():
        assert np.allclose(np.asarray(r["x"]), np.asarray(r["seq"]).ravel())


def test_forecast_beats_training_mean(spark, folder):
    snap = snapshots(spark, folder)
    fc = model_jobs.forecast_wip(spark, folder)
    targets = timeseries.horizon_targets(snap).select("queue_name", "snapshot_time", "wip_target_1h")
    pdf = fc.join(targets, ["queue_name", "snapshot_time"]).toPandas().sort_values(
        ["queue_name", "snapshot_time"])
    assert (pdf[["forecast_1h", "forecast_2h", "forecast_4h"]] >= 0).all().all()
    model_err, mean_err = [], []
    for _, g in pdf.groupby("queue_name"):
        cut = int(np.floor(len(g) * 0.8))
        train, test = g.iloc[:cut], g.iloc[cut:].dropna(subset=["wip_target_1h"])
        base = train["wip_target_1h"].mean()
        model_err += list((test["forecast_1h"] - test["wip_target_1h"]) ** 2)
        mean_err += list((base - test["wip_target_1h"]) ** 2)
    assert np.mean(model_err) < np.mean(mean_err)


def test_anomaly_flags_and_embeddings(spark, folder):
    flags = model_jobs.flag_anomalies(spark, folder).toPandas()
    sev = np.select([flags["ratio"] < 1, flags["ratio"] < 1.5, flags["ratio"] < 2.5],
                    ["normal", "low", "medium"], "high")
    assert (flags["severity"] == sev).all()
    assert (flags["is_anomaly"] == (flags["ratio"] > 1)).all()
    emb = model_jobs.embed_sequences(spark, folder).limit(200).toPandas()
    assert all(len(e) == 16 and np.isfinite(e).all() for e in emb["embedding"])
