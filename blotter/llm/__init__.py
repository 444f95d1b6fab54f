"""Text preparation for language model training: filtering, deduplication, mixing, packing and web archives.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Operators that add columns
preserve all rows and all other columns, and overwrite any input column with the same name as an output column.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
