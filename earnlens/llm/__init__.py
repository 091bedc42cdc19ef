"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way. Null text is treated as empty, and empty input gives
an empty result. Columns that an operator does not use are never read, regardless of their names,
and an added column replaces any existing column of the same name. Operators that relate rows to
each other require integer ids: they drop rows with a null id and deduplicate the rest by id, as
described in `frames.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
