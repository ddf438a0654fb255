"""netsift: labelled network-connection logs to model-ready features and
anomaly detectors, as distributed Spark DataFrame jobs."""

from __future__ import annotations

import sys

try:
    from pyspark import cloudpickle

    # Functions handed to Python workers (pandas steps of the detectors and
    # sketches) are shipped by value, so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__version__ = "0.1.0"
