"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)

_JOB_PACKAGES = ("farmcredit.plans", "farmcredit.streaming")
_job_registry: dict[str, Callable] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_jobs() -> dict[str, Callable]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_job_registry.items()))
