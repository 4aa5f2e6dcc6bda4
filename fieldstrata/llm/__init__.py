"""Text corpus preprocessing for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``, and return one row per input row.
Those that return a new table add ``text_hash`` as the last column, so results can be joined back to the input
even when ids are null or duplicated. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
