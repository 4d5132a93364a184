"""Catalog of built-in queries: the public functions of the ``queries`` modules, each taking a session and a folder."""

import importlib
import inspect
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocklight.session import run_concurrently

PACKAGES = (
    "sources",
    "staging",
    "models",
    "plans",
    "sinks",
    "audits",
    "planning",
    "reports",
    "learning",
)


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    module = importlib.import_module(f"stocklight.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }


def run_queries(
    spark: SparkSession, folder: str, names: Iterable[str], as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the named queries' full results for an extract folder or warehouse. ``as_of`` defaults to today."""
    queries, jobs = discover_all_queries(), {}
    for name in names:
        if name not in queries:
            raise ValueError(f"There is no query {name}.")
        kwargs = (
            {"as_of": as_of}
            if "as_of" in inspect.signature(queries[name]).parameters
            else {}
        )
        jobs[name] = partial(queries[name], spark, folder, **kwargs)
    return run_concurrently(spark, jobs)
