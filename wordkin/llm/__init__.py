"""Prepare text corpora for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting operators ignore
all other columns, while operators that filter or rewrite documents pass them through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
