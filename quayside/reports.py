"""Registry of the reports that can be run on a directory of input tables."""

from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_PACKAGES = (
    "channels",
    "forecasts",
    "names",
    "nps",
    "plans",
    "quality",
    "sheets",
    "sources",
)


def discover_reports() -> dict[str, Report]:
    """Return the public functions of each package's ``queries`` and ``steps`` modules by name, except ``read_*``."""
    module_names = [
        f"quayside.{package}.{module}"
        for package in _REPORT_PACKAGES
        for module in ("queries", "steps")
    ]
    modules = [import_module(name) for name in module_names if find_spec(name)]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
    }


def describe_reports() -> str:
    """Return one line per report with its name and docstring summary."""
    return "\n".join(
        f"  {name:30}{report.__doc__.splitlines()[0]}"
        for name, report in discover_reports().items()
    )
