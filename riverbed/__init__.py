"""riverbed: order, app-log and score stream processing on Spark.

A library of DataFrame -> DataFrame functions that run the same way on
batch tables and Structured Streaming.  Sub-packages:

* ``sources``    readers for landed topics, dimension tables and ordered replay
* ``functions``  column expressions: record splitting, JSON, time, numbers
* ``operators``  lookups, windows, aggregates, lateness, triggers, keyed state,
                 sessions and ordered scans
* ``streaming``  sinks, catalog tables, key-value upserts and checkpointed runs
* ``plans``      the ready-made jobs over the warehouse tables
"""

__all__ = ["session"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors
    # need no separate install of the library.
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
