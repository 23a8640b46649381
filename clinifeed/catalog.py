"""Registry of named jobs and the reference SQL for their expected results.

A named job is a public function of ``(spark, data_dir)`` in a package's ``queries`` module. It is
tested against a DuckDB query stored in that package's ``sql`` directory.
"""

import inspect
import re
from collections.abc import Callable
from datetime import date
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PARSERS = {date: date.fromisoformat, int: int, float: float}
PACKAGES = (
    "plans",
    "tables",
    "sources",
    "database",
    "quality",
    "history",
    "identity",
    "reports",
    "streaming",
    "sketches",
    "learning",
)


def get_named_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    modules = [import_module(f"clinifeed.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_job_parameters(job: Job) -> dict[str, date | int | float]:
    """Return the job parameters that can be parsed from strings, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in PARSERS
    }


def get_expected_sql(job: Job) -> str | None:
    """Return a job's reference SQL, or None if its result has no SQL equivalent."""
    file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return expand_sql(file.read_text(encoding="utf-8")) if file.is_file() else None


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{package/name}}`` with the contents of that SQL file."""

    def resolve_include(match: re.Match) -> str:
        file = resources.files("clinifeed") / match[1] / "sql" / f"{match[2]}.sql"
        return expand_sql(file.read_text(encoding="utf-8"))

    return re.sub(r"\{\{(\w+)/(\w+)\}\}", resolve_include, sql)
