"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the job that
applies it to a whole stored table. Nothing else in the package imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this subpackage with each job and need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
