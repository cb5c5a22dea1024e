"""Drift detectors against naive restatements, and the stream form across a restart."""

import math
import os
import tempfile

import numpy as np
from queuepulse.plans import drift_jobs


def naive_page_hinkley(xs):
    n = mean = total = low = 0.0
    fired = []
    for i, x in enumerate(xs):
        n += 1
        mean = 0.9999 * mean + 0.0001 * x
        total += x - mean - 0.005
        low = min(low, total)
        if n >= 30 and total - low > 50:
            fired.append(i)
            n = mean = total = low = 0.0
    return fired


def naive_adwin(xs):
    window, fired = [], []
    for i, x in enumerate(xs):
        window.append(x)
        n = len(window)
        if n < 10:
            continue
        for n0 in range(1, n - 1):
            n1 = n - n0
            mu0 = sum(window[:n0]) / n0
            mu1 = sum(window[n0:]) / n1
            eps = math.sqrt((1 / (2 * n0) + 1 / (2 * n1)) * math.log(4 * n / 0.002))
            if abs(mu0 - mu1) > eps:
                fired.append((i, n0))
                window = window[n0:]
                break
    return fired


def test_detectors_match_naive(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    errors = drift_jobs._errors(spark, folder).toPandas()
    ph = drift_jobs.page_hinkley_drift(spark, folder).toPandas()
    aw = drift_jobs.adaptive_window_drift(spark, folder).toPandas()
    for q, g in errors.groupby("queue_name"):
        g = g.sort_values(["observed_at", "error_id"])
        ids = g["error_id"].to_numpy()
        xs = g["abs_error"].astype(float).tolist()
        want_ph = sorted(ids[i] for i in naive_page_hinkley(xs))
        assert sorted(ph[ph.queue_name == q]["error_id"]) == want_ph
        want_aw = sorted((ids[i], n0) for i, n0 in naive_adwin(xs))
        got_aw = sorted(zip(aw[aw.queue_name == q]["error_id"], aw[aw.queue_name == q]["n0"]))
        assert got_aw == want_aw


def read_table_stream_dir(spark, path, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)
