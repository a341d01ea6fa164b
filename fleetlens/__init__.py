"""Trip, safety and location analytics for ride services on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run in tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
