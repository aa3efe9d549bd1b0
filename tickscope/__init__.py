"""Anomaly detection and reporting for price ticks, using Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few NumPy functions that run inside tasks are pickled by value, so this package does not
# need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
