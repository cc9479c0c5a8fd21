"""Ship Python code that runs inside Spark tasks by value.

Functions handed to ``applyInPandas`` and the classes of Python data sources
are pickled and run in executor Python workers.  Registering their modules to
be pickled by value means the executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
