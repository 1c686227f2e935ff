"""Operators that prepare text corpora for training language models.

Python workers get this package's functions together with each task, so
executors need the third-party libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
