"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and append
result columns. Unless documented otherwise, all operators handle edge cases as follows:

- Null text is treated as an empty string. Long texts are never truncated.
- Each input row produces one output row, so empty input produces empty output.
- Rows with the same id and text are treated as one document and all receive the same result.
- Rows with the same id but different text are separate documents, ordered by text hash. Null ids sort last.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
