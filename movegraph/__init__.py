"""Vehicle movement analytics on Spark.

Location pings from phones, as broker messages, CSV uploads or a table, are
decoded, checked, snapped to a city grid and assembled into trajectories per
driver and hour of the week. The trajectories become weighted directed moves
between grid points, published as keyed JSON messages, averaged across
drivers, and used to estimate trip times.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with the functions Spark sends to Python workers
# (pandas UDFs), so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
