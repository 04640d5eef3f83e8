"""Validate primary-key and not-null constraints, which Parquet tables do not enforce.

Key checks use aggregations, so even a heavily duplicated key is partially aggregated before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import ConstraintError, KeyViolationError, NullViolationError
from quietmerge.functions.names import (
    any_null,
    column,
    columns,
    matching_names,
    pack_struct,
)
from quietmerge.operators.keyed import INSERT, UPDATE, Mutation

NULL_KEY = "null_key"
REPEATED = "repeated"
MAX_ERROR_EXAMPLES = 3


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with ``problem`` and ``row_count``."""
    problem = F.when(any_null(keys), NULL_KEY).when(F.col("row_count") > 1, REPEATED)
    return (
        _count_rows_per_key(rows, keys)
        .select(*columns(keys), problem.alias("problem"), "row_count")
        .where(F.col("problem").isNotNull())
    )


def explain_key_violations(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Like ``find_key_violations``, but classify duplicates as an exact ``copy`` or a ``conflict``.

    ``variants`` counts a key's distinct combinations of ``value_cols``, and ``last_<position_col>``
    is its maximum ``position_col``, such as a line number.
    """
    last_position_col = f"last_{position_col}"
    per_variant = rows.groupBy(
        *columns(keys), pack_struct(value_cols).alias("_qm_variant")
    ).agg(
        F.count("*").alias("row_count"),
        F.max(column(position_col)).alias(last_position_col),
    )
    per_key = per_variant.groupBy(*columns(keys)).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("variants"),
        F.max(column(last_position_col)).alias(last_position_col),
    )
    problem = (
        F.when(any_null(keys), NULL_KEY)
        .when(F.col("variants") > 1, "conflict")
        .when(F.col("row_count") > 1, "copy")
    )
    return per_key.select(
        *columns(keys),
        problem.alias("problem"),
        "row_count",
        "variants",
        column(last_position_col),
    ).where(F.col("problem").isNotNull())


def summarize_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``null_key_rows`` and duplicate-key ``surplus_rows``."""
    row_count = F.col("row_count")
    has_null_key = any_null(keys)
    totals = {
        "row_count": row_count,
        "null_key_rows": F.when(has_null_key, row_count),
        "surplus_rows": F.when(~has_null_key, row_count - 1),
    }
    return _count_rows_per_key(rows, keys).agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in totals.items()
        )
    )


def find_null_violations(
    rows: DataFrame, required_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null in ``required_cols``, with ``output_cols`` and ``column_name``."""
    null_columns = matching_names(
        {name: column(name).isNull() for name in required_cols}
    )
    return rows.where(any_null(required_cols)).select(
        *columns(output_cols), F.explode(null_columns).alias("column_name")
    )


def require_no_violations(
    violations: DataFrame, error_cls: type[ConstraintError], message: str
) -> None:
    """Raise ``error_cls`` with a few examples unless ``violations`` is empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        examples_text = "; ".join(str(row.asDict(recursive=True)) for row in examples)
        raise error_cls(f"{message}, for example {examples_text}", violations)


def require_primary_key(
    rows: DataFrame, keys: Sequence[str], label: str, nullable: bool = False
) -> None:
    """Raise ``KeyViolationError`` if ``keys`` is not a primary key of ``rows``."""
    violations = find_key_violations(rows, keys)
    if nullable:
        violations = violations.where(F.col("row_count") > 1)
    require_no_violations(
        violations, KeyViolationError, f"{label} has null or repeated keys"
    )


def require_not_null(mutation: Mutation) -> None:
    """Raise ``NullViolationError`` if the mutation would write a null to a required column."""
    target = mutation.target
    upserts = mutation.classified.where(F.col("op").isin(INSERT, UPDATE)).select(
        "new.*"
    )
    violations = find_null_violations(upserts, target.spec.required, target.keys)
    require_no_violations(
        violations, NullViolationError, f"{target.name} would get forbidden nulls"
    )


def _count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*columns(keys)).agg(F.count("*").alias("row_count"))
