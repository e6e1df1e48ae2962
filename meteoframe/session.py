"""Helpers for shipping Python code to executors."""

from __future__ import annotations

import sys
import types

from pyspark import cloudpickle

_SHARED = ("builtins", "__main__", "pyspark", "pandas", "numpy", "pyarrow", "py4j")


def ship_by_value(*objects) -> None:
    """Pickle the modules that define ``objects`` by value.

    Functions run on executors (a fetch transport, a text backend) are
    normally pickled by reference and need their module importable there.
    Registering their defining module by value sends its code with the task,
    so the job also works where the package is not installed on executors.
    Objects from Spark, pandas, numpy or the standard library are skipped.
    """
    for obj in objects:
        if isinstance(obj, types.ModuleType):
            module = obj
        else:
            name = getattr(obj, "__module__", None) or type(obj).__module__
            module = sys.modules.get(name)
        if module is None or module.__name__.split(".")[0] in _SHARED:
            continue
        if getattr(module, "__file__", "") and "site-packages" in module.__file__:
            continue
        cloudpickle.register_pickle_by_value(module)
