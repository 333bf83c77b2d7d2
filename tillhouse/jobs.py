"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, source, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _has_job_signature(member)
                ):
                    jobs[name] = member
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query from the ``.sql`` file next to its module, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
