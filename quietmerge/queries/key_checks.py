"""Primary key and not-null checks to run on a table or delivery before a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietmerge.operators.constraints import (
    explain_key_violations,
    find_key_violations,
    find_null_violations,
)
from quietmerge.plans.preflight import TableDeclaration, preflight
from quietmerge.queries.tables import CATALOG_COLUMNS, STOCK_KEY, read

# Candidate merge targets and their declared primary keys.
DECLARED_KEYS = {
    "catalog_stored": ["id"],
    "catalog_staged": ["id"],
    "notes": ["note_id"],
    "stock_levels": STOCK_KEY,
    "stock_writes": STOCK_KEY,
    "source_feeds": [],
    "retired_catalog": ["id"],
}

REQUIRED_IN_DELIVERY = ("id", "field1", "price", "modified")


def keyed_table_preflight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each candidate target exists, declares a primary key and satisfies it."""
    declarations = [
        TableDeclaration(name, f"{sf_dir}/{name}.parquet", keys)
        for name, keys in DECLARED_KEYS.items()
    ]
    return preflight(spark, declarations)


def catalog_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate ids per delivery, distinguishing exact duplicates from conflicts."""
    snapshots_df = read(spark, sf_dir, "catalog_snapshots")
    return explain_key_violations(
        snapshots_df, ["delivered_at", "id"], CATALOG_COLUMNS, "line_no"
    )


def compound_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find violations of the composite primary key (order key, line number) in ``lineitem``."""
    return find_key_violations(
        read(spark, sf_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def catalog_null_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per null value in a required column of the staged delivery."""
    staged_df = read(spark, sf_dir, "catalog_staged")
    violations_df = find_null_violations(
        staged_df, REQUIRED_IN_DELIVERY, ["line_no", "id"]
    )
    return violations_df.select("line_no", "column_name", "id")
