"""Operators that prepare a text corpus for language model training. See README.md in this folder for an overview.

Unless documented otherwise, operators take documents with ``doc_id`` (long) and ``text`` columns and handle edge
cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` identifies a text. Rows with a null ``doc_id`` are dropped, and duplicate rows count once per occurrence.
- Other columns are ignored, regardless of name. Operators that filter or rewrite documents pass them through.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
