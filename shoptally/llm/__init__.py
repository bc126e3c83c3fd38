"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column. It reads only the columns it references, so other column names cannot conflict.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
