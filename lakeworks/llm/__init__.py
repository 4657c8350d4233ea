"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns. Those that add columns to their input overwrite
existing columns of the same name; the others ignore extra columns. Empty input produces empty
output, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
