"""Text corpus preparation for language models: deduplication, filtering, mixing and output.

The operators expect documents with `doc_id` and `text` columns. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
