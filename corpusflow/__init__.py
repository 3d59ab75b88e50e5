"""Spark jobs that turn document dumps and lookup data into clean, current, searchable tables."""

import sys

from pyspark import cloudpickle

# Serialize the few Python helpers that run inside tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
