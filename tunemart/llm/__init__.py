"""Text preparation for language model training: filtering, deduplication, redaction, mixing and formatting.

Unless an operator states otherwise, documents are a DataFrame with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
