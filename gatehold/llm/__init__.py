"""Corpus preparation for language-model training: count, identify, filter, deduplicate, mix, pack and search.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, plus ``source`` where required.
``queries`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
