"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that return documents pass
through all other columns, regardless of name, and overwrite any that match an output column.
Operators that return a separate table ignore extra columns. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
