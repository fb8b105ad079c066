"""Operators that prepare training data for language models: filtering, deduplication, scoring, mixing and more.

See README.md in this directory for an overview. All operators follow these conventions:

- IDs are integers. Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are never truncated. A task's memory usage is proportional to its longest text.
- Operators that add columns overwrite input columns with the same names.
  All other input columns are preserved and never cause name collisions.
- Intermediate tables are written to the shared ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
