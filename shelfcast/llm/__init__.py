"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its operators take DataFrames; ``queries``
applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
