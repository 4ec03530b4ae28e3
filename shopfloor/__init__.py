"""Manufacturing quality analytics on PySpark.

Functions that run inside Spark's Python workers are sent with their code, so
the package has to be importable on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
