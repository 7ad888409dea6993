"""LLM training data preparation: filtering, deduplication, formatting and packing.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` columns and
returns one row per input row, including duplicates. Input columns are preserved, except that an
output column replaces an input column of the same name. Null text is treated as empty, text is
never truncated, and empty input produces empty output.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle task functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(tallyhouse)
