"""Queue and SLA analytics on Spark.

DataFrame-in, DataFrame-out operators for work-queue operations data: event
validation and deduplication, five-minute feature snapshots, case lifecycles,
risk statistics over scenario runs, model evaluation, calibration, drift
detection and staffing advice.  Jobs in :mod:`queuepulse.plans` read a folder
of Parquet tables and compose the operators.
"""

import sys

from pyspark import cloudpickle

# Ship the package's functions to Python workers by value, so executors run
# grouped pandas steps without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
