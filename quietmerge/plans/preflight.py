"""Validate before writing that each target exists, declares a primary key and satisfies it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.errors import MissingKeyError, MissingTableError
from quietmerge.operators.constraints import NULL_KEY, summarize_key_violations
from quietmerge.sources.scratch import create_literal_df
from quietmerge.sources.targets import load_keyed
from quietmerge.spec import TableSpec

OK = "ok"

_REPORT_SCHEMA = "table_name string, status string, row_count long, null_key_rows long, surplus_rows long"


@dataclass(frozen=True)
class TableDeclaration:
    """A table to check: its ``name`` in the report, its ``location``, and its ``keys``.

    ``keys`` is optional for a stored table, whose metadata already defines them.
    """

    name: str
    location: str
    keys: Sequence[str] = ()


def preflight(
    spark: SparkSession, declarations: Sequence[TableDeclaration]
) -> DataFrame:
    """Return one validation row per table, using a single query that reads only key columns.

    ``status`` is the first match among ``missing``, ``no_key``, ``null_key``, ``repeated_key``
    and ``ok``. Counts come from ``summarize_key_violations`` and are null for the first two.
    """
    return reduce(
        DataFrame.union,
        (_check_table(spark, declaration) for declaration in declarations),
    )


def _check_table(spark: SparkSession, declaration: TableDeclaration) -> DataFrame:
    spec = TableSpec(declaration.keys) if declaration.keys else None
    try:
        table = load_keyed(spark, declaration.location, spec)
    except (MissingTableError, MissingKeyError) as error:
        status = "missing" if isinstance(error, MissingTableError) else "no_key"
        return create_literal_df(
            spark, [(declaration.name, status, None, None, None)], _REPORT_SCHEMA
        )
    status = (
        F.when(
            (F.col("null_key_rows") > 0) & F.lit(not table.spec.nullable_keys), NULL_KEY
        )
        .when(F.col("surplus_rows") > 0, "repeated_key")
        .otherwise(OK)
    )
    name = F.lit(declaration.name).alias("table_name")
    return summarize_key_violations(table.rows, table.keys).select(
        name, status.alias("status"), "*"
    )
