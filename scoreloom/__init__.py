"""Assemble one document per entity from keyed extracts, derive features and score them, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in Python workers by value, so the package only has to be
# installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
