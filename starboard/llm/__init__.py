"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as empty. IDs may be null or duplicated.
* Rows with the same ID and text are duplicates of one document, and each gets the same result.
* Texts are processed whole, so a task's memory usage scales with the longest one.
* Other columns are ignored or passed through. An output column replaces any input column with the same name.
* Empty input produces an empty result with the usual schema.

This package is pickled by value and shipped with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
