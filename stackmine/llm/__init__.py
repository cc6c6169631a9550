"""Prepare a text corpus for training language models: filter, deduplicate, scan, audit, mix, tokenize, archive.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Operators that add columns keep every row and overwrite input columns with the same names.
- Operators that return a new table ignore any extra input columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
