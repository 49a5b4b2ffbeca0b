"""Matrix and graph analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
