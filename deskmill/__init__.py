"""Spark jobs that turn help-desk ticket exports into a redacted question-and-answer dataset."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
