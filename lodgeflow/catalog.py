"""Discovery of the library's built-in queries by name."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("lodgeflow.plans", "lodgeflow.streaming", "lodgeflow.models")
_PREFIX = "query_"


def all_queries() -> dict[str, Query]:
    """Return all ``query_<name>`` functions by name. Each takes a session and a data directory."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = member
    return dict(sorted(queries.items()))


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB SQL versions of the queries. Tables must be registered by name.

    Each is read from a package's ``sql`` folder and prefixed with the views in ``_views.sql``.
    """
    views_sql = (resources.files("lodgeflow.plans") / "sql" / "_views.sql").read_text(
        "utf-8"
    )
    sql_dirs = [resources.files(package) / "sql" for package in _PACKAGES]
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{views_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if not file.name.startswith("_")
    }
