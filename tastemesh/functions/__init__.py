"""Builders of SQL expressions, and the array arithmetic that runs inside tasks."""

import sys

from pyspark import cloudpickle

# Task code travels inside the tasks, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
