"""Job registry: discovers every public function that takes `(spark, source)` and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "bakery",
    "repair",
    "rental",
    "helpdesk",
    "airline",
    "hotel",
    "quality",
    "housekeeping",
    "analyses",
    "streaming",
    "plans",
)


def all_jobs() -> dict[str, Job]:
    """The jobs by name, which is `<package>.<function>` as in 'bakery.top_products'."""
    jobs = {}
    for package in PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(f"opsmart.{package}").__path__
        ):
            module = import_module(f"opsmart.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[f"{package}.{name}"] = function
    return jobs


def writes_output(job: Job) -> bool:
    """Return whether a job accepts an `output` directory to write to."""
    return "output" in inspect.signature(job).parameters


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
