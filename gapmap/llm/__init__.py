"""Operations that prepare text corpora for training language models.

Functions of this package travel to the Python workers with each job, so workers need only NumPy,
PyArrow and the libraries that an operation names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
