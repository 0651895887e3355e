"""Operators for preparing text to train language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables
``documents``, ``labels``, ``pages`` and ``benchmark`` of a folder.

Tasks carry this package's functions by value, so executors need Python, numpy, pandas
and pyarrow, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
