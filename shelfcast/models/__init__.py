"""Distributed model training and inference.

Training examples stay on the executors in blocks of bounded size. Each pass sends the model to
the executors and returns aggregates whose size depends only on the model.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
