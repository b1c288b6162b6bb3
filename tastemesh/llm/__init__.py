"""Text preparation for LLM training: language ID, deduplication, filtering, scoring, mixing and tokenization.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as empty. Texts are never truncated.
- A word is a run of characters other than the ASCII space, tab, LF, VT, FF and CR.
- Ids may be duplicated or null. Where order matters, null ids sort last.
- Other columns never affect the result. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
