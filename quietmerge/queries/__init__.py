"""The library at work on a retailer's catalog, notes, customers, stock and orders.

Every public function in the topic modules takes a session and the folder that holds the Parquet
tables of ``tables.SCHEMAS``, and returns a DataFrame. The inputs are never changed: a query that
writes first stores its own copy of the target in scratch space.

Beside each topic module, a ``_sql`` module states the same results in plain DuckDB SQL, and the
tests hold the two against each other.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "catalog_csv",
    "catalog_deliveries",
    "catalog_merges",
    "catalog_reports",
    "customers",
    "key_checks",
    "notes",
    "product_specs",
    "rollups",
    "source_feeds",
    "stock_churn",
    "stock_history",
    "stock_statements",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """The queries of all ``TOPICS``, by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
