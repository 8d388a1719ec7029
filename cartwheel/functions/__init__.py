"""Column expressions shared by the jobs."""

from __future__ import annotations

import sys


def ship_with_tasks(module_name: str) -> None:
    """Send a module's Python functions to executors by value.

    Functions used inside ``pandas_udf``/``applyInPandas`` are normally
    pickled by reference, which needs this package installed on every
    executor. Registering the module with cloudpickle's by-value mode makes
    the tasks self-contained, so jobs run on clusters that only have PySpark.
    """
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
