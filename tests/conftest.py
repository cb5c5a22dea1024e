import os
import tempfile

import duckdb
import pytest

from queuepulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="queuepulse-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_for(folder):
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def assert_same(spark_df, duck_df, keys, rtol=1e-9, atol=1e-9):
    """Order-insensitive equality of a Spark result and a DuckDB result on ``keys``."""
    import numpy as np
    import pandas as pd

    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    right = duck_df
    assert sorted(left.columns) == sorted(right.columns), (list(left.columns), list(right.columns))
    for frame in (left, right):
        for c in frame.columns:
            if str(frame[c].dtype).startswith("datetime64"):
                frame[c] = pd.to_datetime(frame[c], utc=True)
    assert len(left) == len(right), (len(left), len(right))
    merged = left.merge(right, on=keys, how="outer", suffixes=("_s", "_d"), indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    for c in left.columns:
        if c in keys:
            continue
        a, b = merged[c + "_s"], merged[c + "_d"]
        try:
            af, bf = a.astype(float), b.astype(float)
            same = (af.isna() & bf.isna()) | np.isclose(af, bf, rtol=rtol, atol=atol)
        except (TypeError, ValueError):
            same = a.astype(str) == b.astype(str)
        assert same.all(), (c, merged.loc[~same, keys + [c + "_s", c + "_d"]].head())
