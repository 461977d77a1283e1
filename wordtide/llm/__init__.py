"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
tables of a data folder. The per-row functions run in Python workers and travel with the job, so
the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
