"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. Throughout the package, null text is treated as empty and
texts are never truncated. Spark handles partitioning and shuffling; batches of texts or vectors are processed with
NumPy and Arrow.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
