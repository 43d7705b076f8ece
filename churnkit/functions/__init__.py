"""Column expressions and the NumPy network kernel that runs inside Spark tasks."""

from __future__ import annotations

import types


def ship_by_value(module: types.ModuleType) -> None:
    """Pickle ``module``'s functions by value, so Python workers need not import the package.

    On a cluster where the package is installed on every executor this is
    harmless; in a fresh local session it lets UDF closures find the kernel.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
