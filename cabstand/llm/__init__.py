"""Text corpus preprocessing for language model training.

*Documents* are DataFrames with an integer ``doc_id`` and a ``text``; *pages* have ``page_id``,
``url`` and ``html``. Operators read only their declared columns, so extra columns never cause name
collisions. Operators that filter or duplicate rows pass all columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
