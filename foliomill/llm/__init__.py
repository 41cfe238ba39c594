"""Operators that turn a text corpus into training data for language models.

Each operator has its own module and works on DataFrames; ``jobs`` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
