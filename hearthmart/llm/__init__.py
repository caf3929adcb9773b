"""Operators that turn crawled pages and documents into training data for language models.

Documents have `doc_id` and `text` columns. An operator that adds columns overwrites existing columns
of the same name and passes all others through, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
