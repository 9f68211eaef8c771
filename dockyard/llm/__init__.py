"""Corpus preparation for language-model training data.

Each module holds one operator with a general DataFrame interface, and the job that
applies it to a tables folder. Functions that run inside tasks travel with the plan, so
executors need only Spark's Python packages, not an installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
