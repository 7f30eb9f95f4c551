"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and packing.

The operators take DataFrames and select only the columns they need, so extra input columns cannot cause
name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
