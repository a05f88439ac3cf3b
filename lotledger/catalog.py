"""Job discovery. A job is a function that takes a Spark session and the ledger's source directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger import models, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for _, module_name, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_name), inspect.isfunction
            ):
                if function.__module__ == module_name and inspect.getfullargspec(
                    function
                ).args == ["spark", "source"]:
                    jobs_by_name[name] = function
    return jobs_by_name
