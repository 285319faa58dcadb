"""Catalog of named queries and the reference SQL that defines their expected results.

A query is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries`` module.
If its result can be specified exactly, ``sql/NAME.sql`` in the same package provides a DuckDB
implementation that is independent of the Spark code, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_PACKAGES = (
    "mining",
    "ledger",
    "datasets",
    "reports",
    "inventory",
    "advisories",
    "risk",
    "code_analysis",
    "history",
    "graphs",
    "estimates",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [
        importlib.import_module(f"scanlake.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Load each query's reference SQL, if any, expanding ``{{name}}`` to include ``name.sql``."""
    sql_by_name = {
        path.stem: path.read_text("utf-8") for path in _ROOT.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_includes(match[1])})",
            sql_by_name[name],
        )

    return {
        name: expand_includes(name)
        for name in discover_queries()
        if name in sql_by_name
    }
