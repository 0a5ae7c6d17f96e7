"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``; see ``corpus`` for
their shared conventions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship Python worker code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
