"""Statistical models of the valuation table.

Spark handles all work that scales with the table size. NumPy runs either inside tasks, on time
series whose length is bounded by the calendar, or on fixed-size aggregates.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
