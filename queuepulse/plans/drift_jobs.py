"""Jobs that watch each queue's forecast errors for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuepulse.operators import drift
from queuepulse.session import fresh_path, output_path
from queuepulse.sources import tables
from queuepulse.streaming.runner import read_batches, read_table_stream, run_available, write_batch


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return drift.clean_errors(tables.read_table(spark, folder, "forecast_errors"))


def page_hinkley_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Page-Hinkley firings per queue over its time-ordered forecast errors."""
    return drift.page_hinkley(_errors(spark, folder))


def adaptive_window_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Adaptive-window change points per queue over its time-ordered forecast errors."""
    return drift.adaptive_window(_errors(spark, folder))


def drift_monitor(spark: SparkSession, folder: str, checkpoint: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Both detectors over the forecast-error stream; drift events appended to a table.

    The error table is consumed as a file stream; detector state per queue lives
    in the stream's state store, so a restart from ``checkpoint`` continues
    where it stopped.  Returns the drift events table read back.
    """
    checkpoint = checkpoint or fresh_path(spark, "drift-monitor-checkpoint")
    events_path = output_path(spark, "drift_events", out_dir) if out_dir else \
        fresh_path(spark, "drift-events")
    stream = drift.clean_errors_stream(read_table_stream(spark, folder, "forecast_errors"))
    run_available(drift.drift_monitor_stream(stream),
                  lambda df, batch_id: write_batch(df, events_path, batch_id), checkpoint)
    return read_batches(spark, events_path, drift.MONITOR_SCHEMA)


def drift_monitor_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch form of the drift monitor over the whole error table."""
    return drift.drift_monitor(_errors(spark, folder))
