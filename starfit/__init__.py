"""Rating analytics and prediction on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
