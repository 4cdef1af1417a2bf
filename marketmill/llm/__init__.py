"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column; some operators also read
`lang` or `source`. Null values and duplicate rows are allowed. Other columns are passed through,
except that an output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
