"""Registry of the library's jobs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tillstream import models, plans, streaming
from tillstream.streaming.job import Job


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in (streaming, plans, models):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield name, member


def jobs() -> dict[str, type[Job]]:
    """Return all runnable streaming job classes, keyed by name."""
    classes = (
        member for _, member in _iter_public_members() if inspect.isclass(member)
    )
    return {
        job_cls.name: job_cls
        for job_cls in classes
        if issubclass(job_cls, Job) and hasattr(job_cls, "name")
    }


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, which take ``(spark, data_dir)`` and read a directory of input tables."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
