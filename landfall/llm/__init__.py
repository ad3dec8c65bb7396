"""Prepare a text corpus for language model training: cleaning, scoring, packing and sharding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Other columns are passed through, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
