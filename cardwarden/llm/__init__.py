"""Text corpus preparation for language-model training: extraction, filtering, dedup and packing.

Operators take DataFrames. A documents table has an integer ``doc_id`` and a ``text`` column; a pages
table has an integer ``page_id``, a ``url`` and an ``html`` column. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, whatever its length.
- IDs may be null or duplicated. Documents are ordered by ID, nulls last, and then by text hash.
  Rows with the same ID and hash get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return their input rows pass these columns through
  unchanged, except that a documented output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
