"""Conform rows to a table's schema so that format differences are not detected as changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.names import column, columns


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    mapping: Mapping[str, str | Column] | None = None,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Rename, cast, add, drop and reorder the columns of ``rows`` to match ``schema``.

    Args:
        rows: A feed, or a stored table undergoing schema evolution.
        schema: The target schema. Columns missing from ``rows`` are filled with null.
        mapping: Maps target column names to source columns or expressions.
        keep: Extra columns to pass through after the target columns.
    """
    if not (mapping or keep) and rows.schema.toNullable() == schema.toNullable():
        return rows
    return rows.select(
        *columns([*conformed_columns(rows.schema, schema, mapping or {}), *keep])
    )


def cast_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``rows`` that appear in ``schema``, leaving the others unchanged.

    Cast keys before checking for duplicates: ``'1'`` and ``'01'`` are the same number.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: column(field.name).cast(field.dataType)
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return rows.withColumns(casts) if casts else rows


def conformed_columns(
    source_schema: StructType,
    target_schema: StructType,
    mapping: Mapping[str, str | Column],
) -> list[str | Column]:
    """Build the select list for ``conform_to_schema``, using plain names for matching columns."""
    source_types = {field.name: field.dataType for field in source_schema.toNullable()}
    projection = []
    for field in target_schema.toNullable():
        if field.name not in mapping and source_types.get(field.name) == field.dataType:
            projection.append(field.name)
        else:
            source_col = mapping.get(
                field.name, field.name if field.name in source_types else F.lit(None)
            )
            projection.append(column(source_col).cast(field.dataType).alias(field.name))
    return projection
