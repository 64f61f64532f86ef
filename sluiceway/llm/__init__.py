"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
