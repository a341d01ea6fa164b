"""Text corpus preprocessing for language model training.

All document operators follow the same conventions. Documents are keyed by the integer `doc_id`:
rows with a null id cannot be reported on and are dropped, and rows with the same id are treated as
duplicates. Null text is treated as empty, texts are never truncated, other columns may have any
name, and empty input produces empty output. Only the manifest, which must cover every row, treats
each row independently.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
