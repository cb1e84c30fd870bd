"""Operators that prepare text corpora for training language models, and their jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
