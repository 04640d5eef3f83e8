"""Open any table that Spark can read as a statement target."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quietmerge.errors import MissingKeyError, MissingTableError
from quietmerge.operators.keyed import KeyedTable
from quietmerge.sources.files import Folder
from quietmerge.sources.table import StoredTable
from quietmerge.spec import TableSpec


def load_keyed(
    spark: SparkSession, location: str, spec: TableSpec | None = None
) -> KeyedTable:
    """Open a stored table, plain Parquet files or a table in Spark's catalog.

    A ``location`` without a slash is treated as a catalog table name. Only a stored table records
    its primary key; the other sources require a ``spec``.

    Raises:
        MissingTableError: The table does not exist.
        MissingKeyError: No primary key is declared for the table.
    """
    is_path = "/" in location
    if is_path and StoredTable.exists(spark, location):
        return StoredTable.open(spark, location, spec=spec).keyed
    if not (
        Folder(spark, location).exists()
        if is_path
        else spark.catalog.tableExists(location)
    ):
        raise MissingTableError(f"the table {location} does not exist")
    if spec is None or not spec.keys:
        raise MissingKeyError(f"{location} declares no primary key")
    rows = spark.read.parquet(location) if is_path else spark.table(location)
    return KeyedTable(rows, spec, location)
