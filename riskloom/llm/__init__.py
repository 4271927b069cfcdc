"""Spark jobs for LLM text preprocessing: cleaning, deduplication, mixing and packing.

A corpus is a DataFrame with `doc_id` and `text` columns. Every operator follows these rules:

- Null text is treated as empty, and null is a valid id.
- Texts are never truncated.
- Reports have one row per input row, and duplicate rows get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
