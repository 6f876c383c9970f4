"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and packing.

The operators take and return DataFrames; ``queries`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
