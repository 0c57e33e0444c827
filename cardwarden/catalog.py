"""Discovery of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwarden import plans, streaming


def _is_job_function(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    matches = (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
    return matches and not func.__name__.startswith("_")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if _is_job_function(func)
    }
