"""Operators that turn a text corpus into training data: identify, deduplicate, scan, mix, format and pack.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need
numpy, pyarrow, xxhash and the tokenizer libraries, but do not need tradelake installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
