"""Prepare a text corpus for training language models: extract, filter, deduplicate, redact and tokenize it.

Unless its docstring says otherwise, every operator follows these conventions:

- It reads ``doc_id`` and ``text`` and ignores all other columns, regardless of their names.
- It returns one row per input row. Duplicate rows are preserved, ids may be null or non-unique, and
  empty input produces empty output.
- It processes full texts of any length. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Offsets are 0-based, and interval ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
