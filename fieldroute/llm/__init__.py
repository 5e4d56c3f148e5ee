"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. Functions that run inside Python tasks are
shipped with the task, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
