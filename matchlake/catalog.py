"""Registry of jobs that run on a directory of input tables, discovered by their `run_` prefix."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchlake import plans, streaming

JOB_PREFIX = "run_"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions keyed by job name. Each takes `(spark, data_dir)`."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            registry |= {
                name.removeprefix(JOB_PREFIX): job
                for name, job in members.items()
                if name.startswith(JOB_PREFIX)
            }
    return dict(sorted(registry.items()))
