"""Catalog of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "privacy", "analytics", "models", "streaming")


def named_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by function name."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(f"annalake.{package}").__path__
        ):
            module = import_module(f"annalake.{package}.{module_info.name}")
            queries |= {
                name: value
                for name, value in vars(module).items()
                if _is_query(value, module.__name__)
            }
    return queries


def reference_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL over the input tables for each query with an exact result.

    Each query's SQL is in the `sql` directory next to its module and may use the views in `sources/sql`.
    By default these views read `users_cdc` and the event files. A `-- bronze: <query>` or
    `-- files: <condition>` line in the SQL file overrides the corresponding source.
    """
    root = resources.files("annalake")
    landing_sql, events_sql = (
        (root / f"sources/sql/{name}.sql").read_text("utf-8").strip()
        for name in ("landing", "events")
    )

    def add_source_ctes(statement: str) -> str:
        bronze_match = re.search(r"^-- bronze: (.+)$", statement, re.MULTILINE)
        files_match = re.search(r"^-- files: (.+)$", statement, re.MULTILINE)
        landing_ctes = (
            landing_sql.replace(
                "FROM event_lines", f"FROM archived_lines WHERE {files_match[1]}"
            )
            if files_match
            else landing_sql
        )
        ctes = [
            landing_ctes,
            f"bronze AS ({bronze_match[1] if bronze_match else 'FROM users_cdc'})",
            events_sql,
        ]
        return "WITH\n{}\nSELECT * FROM (\n{})".format(",\n".join(ctes), statement)

    sql_files = [
        file for package in _PACKAGES for file in (root / package / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): add_source_ctes(file.read_text("utf-8"))
        for file in sql_files
    }


def _is_query(value: object, module_name: str) -> bool:
    if not inspect.isfunction(value) or value.__module__ != module_name:
        return False
    signature = inspect.signature(value)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
