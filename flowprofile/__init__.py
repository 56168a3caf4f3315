"""Behaviour profiling of labelled network flows on Apache Spark.

``operators`` provides DataFrame transformations; ``plans`` composes them into jobs over a
directory of tables; ``streaming`` updates results incrementally as data arrives.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
