"""tallyframe: Spark jobs for product event counts, keyed record commands and event feeds.

The package is a set of ``DataFrame -> DataFrame`` transforms (``operators``,
``functions``), readers and writers at the edges (``sources``), whole batch jobs
over a folder of tables (``plans``) and Structured Streaming jobs
(``streaming``). Batch and streaming jobs share the same transforms.
"""

import sys

from pyspark import cloudpickle

TRACKED_PRODUCT_IDS = ("123", "124", "125")  # product ids counted by default

# Python functions that run on executors (Arrow UDFs, stateful functions) are
# shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["TRACKED_PRODUCT_IDS"]
