"""Operators that turn a text corpus into training data for a language model.

Each operator reads only the columns it specifies, so other column names are unrestricted. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
