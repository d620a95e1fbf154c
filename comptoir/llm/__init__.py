"""Operators that prepare text corpora and conversations for language-model training.

The functions that run inside tasks travel with the job, so the executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
