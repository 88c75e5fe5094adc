"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. The array code that runs inside its tasks
is pickled by value, so executors need numpy, pyarrow and tiktoken but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
