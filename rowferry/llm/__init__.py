"""Operators that prepare a text corpus for training language models.

The manifest and vector search operators return separate tables and document their own contracts. Every other operator
takes a DataFrame of documents and returns it with output columns added, following these conventions:

- Input columns pass through regardless of name, unless an output column of the same name overwrites them.
- Null text is treated as an empty string. Texts are always read in full, so the longest must fit in task memory.
- Ids are integers and need not be unique. Every row gets a result, and null ids are treated as the largest.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
