"""Operators that prepare text, chat logs, web pages and embeddings for
training language models.

Worker functions travel to the executors by value, so the package need not be
installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
