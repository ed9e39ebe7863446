"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each job, so
executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
