"""Training corpus preparation: filtering, deduplication, decontamination, scoring and mixing.

Every operator takes a DataFrame and returns it with result columns added. All follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its ``doc_id`` and text. Duplicate rows count as one document, and each
  row receives that document's result.
- "Earlier" means a smaller ``doc_id``, with ties broken by text hash. Documents with a null id are
  also ordered by text hash and sort after all ids below 2**62.
- A result column overwrites an input column of the same name. All other columns pass through unchanged.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
