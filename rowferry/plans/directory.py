"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import rowferry.jobs
from rowferry.jobs.framework import Job
from rowferry.plans import areas


def get_all_jobs() -> dict[str, Job]:
    """Return all declared jobs, keyed and sorted by name."""
    module_infos = pkgutil.walk_packages(rowferry.jobs.__path__, "rowferry.jobs.")
    modules = [
        areas,
        *(importlib.import_module(module.name) for module in module_infos),
    ]
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return dict(
        sorted({name: fn for name, fn in functions if hasattr(fn, "transform")}.items())
    )
