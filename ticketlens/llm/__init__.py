"""Operators that prepare documents, pages and chats as language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables
of a folder. Functions that run in Python workers are shipped with the job, so the
workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
