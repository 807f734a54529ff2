"""Discovery of built-in jobs: public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_files(job: Callable[..., DataFrame]) -> bool:
    """Check whether a job writes its own files or tables to an ``out_dir``."""
    return "out_dir" in inspect.signature(job).parameters


def get_job_description(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]
