"""Sync a stored table from one raw delivery or from multiple external feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from quietmerge.operators.conform import cast_columns
from quietmerge.operators.feeds import (
    Source,
    accepted_rows,
    combine_sources,
    rejected_rows,
)
from quietmerge.operators.keyed import KeyedTable, Mutation
from quietmerge.operators.merge import merge
from quietmerge.plans.statements import run_statement
from quietmerge.sources.named_table import CatalogTable
from quietmerge.sources.outputs import OutputFolder
from quietmerge.sources.table import WriteResult, StoredTable
from quietmerge.spec import TableSpec


def sync_delivery(
    table_path: str,
    delivery: DataFrame,
    *,
    position: str | None = "line_no",
    quarantine: str | None = None,
    **merge_options,
) -> WriteResult:
    """Merge an unvalidated delivery into a stored table.

    Args:
        table_path: The path of the stored table.
        delivery: The raw rows, deduplicated by keeping the highest ``position`` per key.
        position: A unique ordering column, such as a line number. If ``None``, a null or duplicate
            key fails the sync.
        quarantine: A folder for rows with a null key and for superseded duplicates.
        merge_options: Passed to ``merge``, for example ``delete_missing=True``.
    """
    statement = partial(
        _merge_raw_delivery, delivery, position, bool(quarantine), merge_options
    )
    return run_statement(
        delivery.sparkSession, table_path, statement, quarantine=quarantine
    )


def sync_named_table(
    name: str,
    spec: TableSpec,
    delivery: DataFrame,
    *,
    position: str | None = "line_no",
    quarantine: str | None = None,
    **merge_options,
) -> DataFrame:
    """Like ``sync_delivery``, for a partitioned Spark catalog table; return the applied changes."""
    table = CatalogTable.open(delivery.sparkSession, name, spec)
    mutation = _merge_raw_delivery(
        delivery, position, bool(quarantine), merge_options, table.keyed
    )
    if quarantine and mutation.rejected is not None:
        OutputFolder(delivery.sparkSession, quarantine).append(mutation.rejected)
    return table.write(mutation)


def sync_sources(
    table_path: str,
    sources: Sequence[Source],
    recency_columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    quarantine: str | None = None,
    **merge_options,
) -> tuple[WriteResult, DataFrame]:
    """Deduplicate rows across feeds and merge them into a stored table; see ``combine_sources``.

    Rows with a null key go to ``quarantine``. Returns the write result and the deduplicated rows.
    """
    spark = sources[0].rows.sparkSession
    table = StoredTable.open(spark, table_path)
    deduped_df, null_key_df = combine_sources(
        sources, table.schema, table.spec.keys, recency_columns, keep
    )

    def statement(target: KeyedTable) -> Mutation:
        return replace(
            merge(target, deduped_df, validate=False, **merge_options),
            rejected=null_key_df,
        )

    return (
        run_statement(spark, table_path, statement, quarantine=quarantine),
        deduped_df,
    )


def _merge_raw_delivery(
    delivery: DataFrame,
    position: str | None,
    reject: bool,
    options: dict,
    target: KeyedTable,
) -> Mutation:
    if position is None:
        return merge(target, delivery, **options)
    typed_df = cast_columns(delivery, target.key_schema)
    mutation = merge(
        target,
        accepted_rows(typed_df, target.keys, position),
        validate=False,
        **options,
    )
    rejected_df = rejected_rows(typed_df, target.keys, position) if reject else None
    return replace(mutation, rejected=rejected_df)
