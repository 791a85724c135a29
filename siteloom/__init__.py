"""Spark jobs that process the pages, stylesheet sources, layouts and browser logs of a fleet of static websites."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
