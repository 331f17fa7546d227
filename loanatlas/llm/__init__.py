"""Text corpus preparation for LLM training: cleaning, deduplication, data protection and packing.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Operators that add
columns overwrite existing columns of the same name and preserve all other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
