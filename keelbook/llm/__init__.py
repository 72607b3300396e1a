"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. All operators follow these rules:

- Null text is treated as an empty string. Text is never truncated.
- Every input row gets a result, even if its id is null or duplicated. Rows with the same id and text are
  treated as one document and get the same result. Null ids sort last. Word and phrase counts include every
  row, even duplicates.
- Empty input produces empty output.
- Extra columns may have any name. On a name collision, the output column replaces the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
