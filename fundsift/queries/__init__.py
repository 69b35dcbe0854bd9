"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries use the library's default thresholds and write any job output to scratch storage. To
retain that output, call the job in :mod:`fundsift.plans` or :mod:`fundsift.streaming` directly.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from fundsift.queries import (
    alerts,
    anomalies,
    histories,
    overviews,
    quality,
    risk,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (quality, alerts, histories, overviews, anomalies, risk, streams)


def get_query_catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query_name: str) -> str:
    """Return the query's unoptimized DuckDB SQL equivalent, used as a spec and test oracle."""
    return (
        files(__name__).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )


def list_queries_with_reference_sql() -> list[str]:
    """Return the sorted names of the queries supported by :func:`get_reference_sql`."""
    sql_files = files(__name__).joinpath("sql").iterdir()
    return sorted(sql_file.name.removesuffix(".sql") for sql_file in sql_files)
