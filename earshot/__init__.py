"""Earshot: running counts over sentence streams, and audience reach over follower graphs, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
