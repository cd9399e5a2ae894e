"""Text corpus preparation for language model training: cleaning, mixing, counting and sharding.

Nothing else in the library depends on this package. Unless documented otherwise, its operators
take documents with an integer ``doc_id`` and a ``text`` column, and return one row per input row.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
