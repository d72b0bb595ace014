"""Prepare text corpora for language model training.

The operators take DataFrames; ``queries`` runs each of them on a data directory. Operators that
add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
