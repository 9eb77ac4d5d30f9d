"""PySpark jobs for weather archives, aircraft position logs and text collections."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few helpers that run in Python workers, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
