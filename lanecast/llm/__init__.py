"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Each document is processed in full. A task holds a few megabytes of text at a time, or one document if that is larger.
- Each input row produces one output row, including duplicates and rows with a null ID. Empty input gives empty output.
- Other columns are ignored, regardless of their names. Operators that filter rows pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
