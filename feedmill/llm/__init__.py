"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a directory
of tables; the operators themselves are DataFrame transformations.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
