"""Operators that prepare a text corpus for language model training.

They take a DataFrame with ``doc_id`` and ``text`` columns; ``jobs`` runs each on a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
