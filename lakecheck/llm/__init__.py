"""Operators that prepare text, page and vector tables for training language models.

Nothing else in the library imports this package. Functions that run inside
Python tasks are shipped by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
