"""DataFrame transformations. They take DataFrames and settings, and never depend on the current time.

Most are lazy. Those that need statistics on an intermediate result, or reuse one, materialise it eagerly.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
