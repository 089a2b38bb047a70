"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with a bigint ``doc_id`` and a string ``text``. They select only the columns
they need, so extra columns never cause name collisions, and empty input gives empty output. Each operator's docstring
describes how it handles nulls, ties and duplicate rows. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
