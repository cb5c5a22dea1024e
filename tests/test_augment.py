"""Window views: seeded, finite, of the window's shape, and different from each other."""

import numpy as np

from queuepulse.operators import sequence_models as sm


def views(df, seed):
    rows = sm.augment_views(df, 3, seed).orderBy("snapshot_time", "view").collect()
    return rows, np.array([r["seq"] for r in rows])


def test_views_keep_shape_and_level(spark):
    # Made-up windows of 12 rows by 3 values.
    x = np.random.default_rng(0).normal(size=(20, 12, 3))
    df = spark.createDataFrame([("q", i, w.ravel().tolist()) for i, w in enumerate(x)],
                               "queue_name string, t long, x array<double>") \
        .selectExpr("queue_name", "timestamp_seconds(t) AS snapshot_time", "x")
    rows, seen = views(df, 5)
    assert seen.shape == (40, 12, 3) and np.isfinite(seen).all()
    assert (views(df, 5)[1] == seen).all() and (views(df, 6)[1] != seen).any()
    for i, row in enumerate(rows):
        window = x[i // 2]
        before = np.concatenate([window[:1], window[:-1]])
        want = (1 - row["blend"]) * window + row["blend"] * before
        want[:, row["hidden"]] = window.mean(axis=0)[row["hidden"]]
        assert np.allclose(seen[i], want)
        assert row["blend"] < sm.MAX_BLEND
    assert all((seen[i] != seen[i + 1]).any() for i in range(0, 40, 2))
    assert any(r["hidden"] for r in rows)
