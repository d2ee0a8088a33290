"""Operators for preparing text corpora: mixing, web archives, cleaning,
classification, de-duplication and vector search, all as Spark jobs."""

import sys

from pyspark import cloudpickle

# Ship these modules' code with the functions that run in tasks, so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
