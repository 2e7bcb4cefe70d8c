"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, tokenize and pack.

Every document operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Rows with a null id are dropped.
- Null text is treated as empty. Texts are read in full, regardless of length.
- Other columns are ignored regardless of name, unless the operator is configured to use them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
