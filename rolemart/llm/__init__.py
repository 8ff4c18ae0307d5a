"""Operators that prepare a corpus for language model training: filtering, deduplication, mixing and tokenization.

Documents are rows with a ``doc_id`` (an integer) and a ``text``; embeddings have a ``vec_id`` and an ``embedding``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
