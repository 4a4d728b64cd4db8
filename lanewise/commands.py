"""Discover CLI commands by inspecting function signatures."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("jobs", "plans", "quality", "reports", "measures", "streaming", "models")


def _is_command(function: Callable, module_name: str) -> bool:
    if function.__module__ != module_name or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    first_param, second_param, *_ = *signature.parameters, "", ""
    return (
        first_param == "spark"
        and second_param.endswith("_dir")
        and signature.return_annotation is DataFrame
    )


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a SparkSession and a directory and return a DataFrame, keyed by name."""
    registry = {}
    for package in (import_module(f"lanewise.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in functions
                if _is_command(function, module.name)
            }
    return registry
