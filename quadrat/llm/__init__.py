"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Operators that add columns preserve
the input columns, but overwrite any with the same name. Empty input produces an empty result.
Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

from pyspark import cloudpickle

import quadrat

# Pickle the batch functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(quadrat)
