"""strayline: Spark jobs for a stray-animal notice service and its side projects.

Raw notice fetches, shelters, web members, the web access log and a box-office
project are cleaned into warehouse tables, marts, features and recommendations
with DataFrame, MLlib and Structured Streaming operators.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so the
# package does not have to be installed on every worker.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
