"""Readers and writers for landing files, JSON Lines and SQL databases.

This package is pickled by value and shipped with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
