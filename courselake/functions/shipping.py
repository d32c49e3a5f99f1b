"""Make Python code used inside Spark tasks travel with the task.

Functions run by Python workers (pandas UDFs, ``mapInPandas`` steps, stateful
stream functions) are serialized by value for the modules registered here, so the
jobs also run where this package is not installed on the executors.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
