"""LLM data preparation: cleaning, filtering, deduplication, tokenization and storage.

Each operator documents its required input columns, usually ``doc_id`` and ``text``. Other columns
pass through unchanged unless overwritten by an output column of the same name. Empty input yields
an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
