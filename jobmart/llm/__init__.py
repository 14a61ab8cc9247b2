"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Words are delimited by
ASCII whitespace, and a null text has no words. Operators read only the columns they specify, so
extra columns are allowed. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
