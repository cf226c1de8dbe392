"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Document operators take a DataFrame with
``doc_id`` and ``text`` columns and return the same rows with result columns added. Other columns pass
through unchanged, unless a result column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
