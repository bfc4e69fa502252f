"""Discover the jobs defined in `oddslens.plans`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddslens import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of all job modules, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(plans.__path__)
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
