"""Operators that turn web pages, documents and conversations into training data.

The operators take and return DataFrames; ``jobs`` applies them to a directory of tables. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
