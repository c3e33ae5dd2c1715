"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Their Python functions are pickled by value with each task, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
