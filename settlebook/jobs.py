"""Job discovery. A job is a public function that requires only `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from settlebook import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
