"""Spark jobs that clean, triage, explore, vectorise and cluster support-chat messages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle worker-side functions by value so that executors only need NumPy and PyArrow, without
# this package being installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
