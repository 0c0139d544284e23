"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns, so input names
can't collide with intermediate ones. Added columns overwrite input columns of the same name.
Null text is treated as empty, and empty input produces empty output. Where order matters, rows are
ordered by ascending ``doc_id`` with nulls last. Each text must fit in a single task's memory.

``queries`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
