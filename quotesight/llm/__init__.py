"""Operators that turn raw documents and conversations into training data.

Python code of this subpackage runs inside Spark tasks. It is registered to be
pickled by value, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
