"""NumPy kernels that tasks run on one bounded block of rows at a time.

Kernels are pickled by value, so executors need NumPy and PyArrow but not this package. For that
reason these modules must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
