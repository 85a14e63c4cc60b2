"""Ready-made jobs over a folder of Parquet tables that hold a social network.

A job takes a session and the input folder and returns a DataFrame. One that stores something also
takes ``out_dir``. Where plain single-machine SQL can state a job's result, that SQL stands beside
the job as ``<JOB>_SQL``; the tests hold the distributed plan to it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Every job by name, grouped by module."""
    jobs = {}
    for found in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{found.name}")
        for name, member in vars(module).items():
            defined_here = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if defined_here and not name.startswith("_"):
                jobs[name] = member
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """The SQL that states a job's result, if there is any."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
