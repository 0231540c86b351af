"""Shipping Python task code to executors.

Functions handed to ``applyInPandas`` / ``mapInPandas`` are pickled on the
driver. When the package is not installed on the executors (a notebook, a
local run), registering the defining module with cloudpickle's
pickle-by-value makes each task carry the function's code instead of an
import reference. An installed package works either way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
