"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization, packing and sharding.

Spark handles partitioning and shuffling; within a task, NumPy and Arrow process bounded batches of whole texts.
An operator either adds columns to its input, overwriting any with the same name, or returns a new table and
ignores any input columns not explicitly passed by name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
