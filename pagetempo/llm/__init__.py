"""Prepare crawled text and its embeddings as training data for language models.

The operators work on DataFrames; `queries` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
