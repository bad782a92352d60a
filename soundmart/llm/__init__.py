"""Text preprocessing for language model training: deduplication, filtering, scoring and packing.

The operators take `documents` with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` are dropped because they cannot be identified in the output.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
