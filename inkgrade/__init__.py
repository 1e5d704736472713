"""Essay scoring and corpus analysis on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers used in tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
