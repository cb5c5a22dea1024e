"""Drift detection over each queue's stream of forecast errors.

Both detectors are sequential per queue: a Page-Hinkley test for upward drift
and an adaptive window (ADWIN) that drops its older part when the means of its
two parts differ by more than a Hoeffding-style bound.  In batch, they pass over each
queue's errors in time order and hold a batch of rows and the detector, never the
queue's history.  On a stream, ``applyInPandasWithState`` keeps the detector state per
queue across micro-batches and restores it from the checkpoint on restart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PH_DELTA, PH_THRESHOLD, PH_ALPHA, PH_MIN_N = 0.005, 50.0, 0.9999, 30
ADWIN_DELTA, ADWIN_MIN_N = 0.002, 10

ERROR_COLUMNS = ["queue_name", "error_id", "observed_at", "abs_error"]
PH_SCHEMA = "queue_name string, error_id bigint, observed_at timestamp, statistic double, n bigint"
ADWIN_SCHEMA = ("queue_name string, error_id bigint, observed_at timestamp, n0 bigint, mu0 double, "
                "mu1 double, window_after bigint")
MONITOR_SCHEMA = ("queue_name string, error_id bigint, detected_at timestamp, detector string, "
                  "score double")
PH_STATE = "n long, mean double, total double, low double"
MONITOR_STATE = "n long, mean double, total double, low double, window array<double>"


def clean_errors(errors: DataFrame) -> DataFrame:
    """Errors once per error_id, without null errors."""
    return (errors.dropDuplicates(["error_id"]).where(F.col("abs_error").isNotNull())
            .select(*ERROR_COLUMNS))


class PageHinkley:
    """Page-Hinkley state; ``update`` returns the statistic when drift fires."""

    def __init__(self, n=0, mean=0.0, total=0.0, low=0.0):
        self.n, self.mean, self.total, self.low = n, mean, total, low

    def reset(self):
        self.n, self.mean, self.total, self.low = 0, 0.0, 0.0, 0.0

    def update(self, x: float) -> float | None:
        self.n += 1
        self.mean = PH_ALPHA * self.mean + (1 - PH_ALPHA) * x
        self.total += x - self.mean - PH_DELTA
        self.low = min(self.low, self.total)
        stat = self.total - self.low
        if self.n >= PH_MIN_N and stat > PH_THRESHOLD:
            return stat
        return None


class AdaptiveWindow:
    """ADWIN window; ``update`` returns (n0, mu0, mu1) and drops the old part when it fires."""

    def __init__(self, values=None):
        self.values = list(values or [])

    def update(self, x: float):
        self.values.append(x)
        n = len(self.values)
        if n < ADWIN_MIN_N:
            return None
        v = np.asarray(self.values, dtype=float)
        prefix = np.cumsum(v)
        n0 = np.arange(1, n - 1)
        n1 = n - n0
        mu0 = prefix[n0 - 1] / n0
        mu1 = (prefix[-1] - prefix[n0 - 1]) / n1
        bound = np.sqrt((1.0 / (2 * n0) + 1.0 / (2 * n1)) * math.log(4 * n / ADWIN_DELTA))
        hits = np.nonzero(np.abs(mu0 - mu1) > bound)[0]
        if len(hits) == 0:
            return None
        i = hits[0]
        cut = int(n0[i])
        self.values = self.values[cut:]
        return cut, float(mu0[i]), float(mu1[i])


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["observed_at", "error_id"], kind="mergesort")


def _in_time_order(errors: DataFrame, schema: str, start, fired) -> DataFrame:
    """``fired(rows, *start())`` over each queue's errors in time order; its detectors go on from part to part."""
    def run(batches):
        queue, detectors = None, start()
        for pdf in batches:
            for name, rows in pdf.groupby("queue_name", sort=False):
                if name != queue:
                    queue, detectors = name, start()
                found = fired(rows, *detectors)
                if len(found):
                    yield found

    order = ["queue_name", "observed_at", "error_id"]
    return errors.repartition("queue_name").sortWithinPartitions(*order).mapInPandas(run, schema)


def _page_hinkley_stateful(key: tuple, batches: Iterator[pd.DataFrame],
                           state: GroupState) -> Iterator[pd.DataFrame]:
    det = PageHinkley(*state.get) if state.exists else PageHinkley()
    fired = _page_hinkley_rows(pd.concat(list(batches), ignore_index=True), det)
    state.update((det.n, det.mean, det.total, det.low))
    yield fired


def _page_hinkley_rows(pdf: pd.DataFrame, det: PageHinkley) -> pd.DataFrame:
    out = []
    for r in _ordered(pdf).itertuples(index=False):
        stat = det.update(float(r.abs_error))
        if stat is not None:
            out.append((r.queue_name, r.error_id, r.observed_at, stat, det.n))
            det.reset()
    return pd.DataFrame(out, columns=["queue_name", "error_id", "observed_at", "statistic", "n"])


def _adwin_rows(pdf: pd.DataFrame, det: AdaptiveWindow) -> pd.DataFrame:
    out = []
    for r in _ordered(pdf).itertuples(index=False):
        hit = det.update(float(r.abs_error))
        if hit is not None:
            out.append((r.queue_name, r.error_id, r.observed_at, hit[0], hit[1], hit[2],
                        len(det.values)))
    return pd.DataFrame(out, columns=["queue_name", "error_id", "observed_at", "n0", "mu0", "mu1",
                                      "window_after"])


def _monitor_rows(pdf: pd.DataFrame, ph: PageHinkley, aw: AdaptiveWindow) -> pd.DataFrame:
    out = []
    for r in _ordered(pdf).itertuples(index=False):
        x = float(r.abs_error)
        stat = ph.update(x)
        hit = aw.update(x)
        if stat is not None or hit is not None:
            if stat is not None:
                out.append((r.queue_name, r.error_id, r.observed_at, "page_hinkley", stat))
            else:
                out.append((r.queue_name, r.error_id, r.observed_at, "adwin", abs(hit[1] - hit[2])))
            ph.reset()
    return pd.DataFrame(out, columns=["queue_name", "error_id", "detected_at", "detector", "score"])


def page_hinkley(errors: DataFrame) -> DataFrame:
    return _in_time_order(errors, PH_SCHEMA, lambda: (PageHinkley(),), _page_hinkley_rows)


def adaptive_window(errors: DataFrame) -> DataFrame:
    return _in_time_order(errors, ADWIN_SCHEMA, lambda: (AdaptiveWindow(),), _adwin_rows)


def drift_monitor(errors: DataFrame) -> DataFrame:
    return _in_time_order(errors, MONITOR_SCHEMA, lambda: (PageHinkley(), AdaptiveWindow()), _monitor_rows)


def _monitor_stateful(key: tuple, batches: Iterator[pd.DataFrame],
                      state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        n, mean, total, low, window = state.get
        ph, aw = PageHinkley(n, mean, total, low), AdaptiveWindow(window)
    else:
        ph, aw = PageHinkley(), AdaptiveWindow()
    pdf = pd.concat(list(batches), ignore_index=True)
    rows = _monitor_rows(pdf, ph, aw)
    state.update((ph.n, ph.mean, ph.total, ph.low, [float(v) for v in aw.values]))
    yield rows


def drift_monitor_stream(errors: DataFrame) -> DataFrame:
    """Streaming form: per-queue detector state kept across micro-batches."""
    return errors.groupBy("queue_name").applyInPandasWithState(
        _monitor_stateful, MONITOR_SCHEMA, MONITOR_STATE, "append", GroupStateTimeout.NoTimeout)


def clean_errors_stream(errors: DataFrame) -> DataFrame:
    """Streaming form of :func:`clean_errors`: repeats of an error id dropped, however late they come.

    There is no watermark, since it would drop late errors too; the state holds one
    entry per error id.
    """
    return errors.dropDuplicates(["error_id"]).where(F.col("abs_error").isNotNull()).select(*ERROR_COLUMNS)


def page_hinkley_stream(errors: DataFrame) -> DataFrame:
    """Streaming form of :func:`page_hinkley`: per-queue detector state kept across micro-batches."""
    return errors.groupBy("queue_name").applyInPandasWithState(
        _page_hinkley_stateful, PH_SCHEMA, PH_STATE, "append", GroupStateTimeout.NoTimeout)
