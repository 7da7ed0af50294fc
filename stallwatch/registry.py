"""Query registry that maps names to the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "quality", "analysis", "models", "jobs", "streaming")

Query = Callable[..., DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"stallwatch.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
