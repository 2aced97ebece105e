"""Text corpus preparation for language model training: deduplication, filtering, source mixing and tokenization.

Every operator takes a DataFrame with at least ``doc_id`` (an integer) and ``text``, and follows the same contract:

* Each input row produces a result, so empty input yields empty output.
* Null text is treated as an empty string. Texts are never truncated.
* A document is identified by its id and text. A null id is valid and sorts first. Rows with the same id but
  different text are distinct documents, ordered by text hash. Duplicate rows all get the same result.
* Other columns pass through, unless a result column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
