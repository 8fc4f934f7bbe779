"""Preprocessing of text corpora and embeddings for language model training.

Nothing else in the library depends on this package. Its operators read only the specified input columns.
Other columns are ignored or passed through, and any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
