"""Job discovery and loading of each job's reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

JOB_PACKAGES = ("coachyard.plans", "coachyard.streaming")


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, source, ...)`` functions in the job packages, keyed by name."""
    jobs_by_name = {}
    for package in map(import_module, JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    jobs_by_name[name] = func
    return dict(sorted(jobs_by_name.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the DuckDB query that defines a job's expected output with default parameters.

    Jobs never execute this SQL; tests use it as a reference implementation. Each ``$other``
    placeholder is expanded to the query in ``other.sql``.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", sql)
