"""Patient vital-sign monitoring and study analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
