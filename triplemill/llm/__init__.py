"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator preserves all input rows and columns, treats null text as an empty string,
and overwrites any input column with the same name as an output column. An empty DataFrame yields an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
