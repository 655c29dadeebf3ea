"""Credit-risk feature engineering, screening and modelling on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with them and executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
