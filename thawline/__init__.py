"""River-gage and ice break-up analytics on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run on executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
