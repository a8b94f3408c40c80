"""Preparation of text corpora for training language models.

Operators take DataFrames of documents (``doc_id``, ``text`` and any other
columns) and return DataFrames; each module holds one operator and the job
that applies it to a whole ``documents`` table.

Functions of this package that run inside tasks travel with the tasks, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
