"""Executor-side kernels that process bounded batches, pickled by value to ship with each task."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
