"""Reusable query patterns that keep partitions balanced under heavy key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
