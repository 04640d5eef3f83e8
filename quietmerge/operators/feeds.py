"""Deduplicate raw feeds to one row per key so that they can be merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.names import (
    alias_columns,
    any_null,
    column,
    columns,
    order_keys_for_sort,
    is_true,
    pack_struct,
    quoted,
    named_struct,
)
from quietmerge.functions.text import to_display_string
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.constraints import NULL_KEY
from quietmerge.operators.skew import lookup
from quietmerge.sources.scratch import materialize

SUPERSEDED = "superseded"

LAST_POSITION = "_qm_last"


@dataclass(frozen=True)
class Source:
    """An external feed, with a mapping from target columns to source columns or expressions."""

    rows: DataFrame
    mapping: Mapping[str, str | Column] = field(default_factory=dict)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, with nulls sorting lowest.

    Uses an aggregation rather than a window so that each task reduces a hot key to one row before
    the shuffle. ``aggregates`` are computed over all of a key's rows and added as extra columns.
    """
    latest = F.max_by(_non_key_struct(rows, keys), pack_struct(order_by)).alias(
        "_qm_row"
    )
    deduplicated = rows.groupBy(*columns(order_keys_for_sort(keys))).agg(
        latest, *alias_columns(aggregates)
    )
    output_cols = (
        quoted(n) if n in keys else f"_qm_row.{quoted(n)}" for n in rows.columns
    )
    return deduplicated.select(*output_cols, *columns(aggregates))


def accepted_rows(feed: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return the row with the highest ``position_col`` for each non-null key."""
    return latest_per_key(feed.where(~any_null(keys)), keys, [position_col])


def rejected_rows(feed: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return the rows ``accepted_rows`` drops, with a ``problem``: ``null_key`` or ``superseded``.

    Any problem already set by a parser is preserved. Duplicate keys are found first, from the key
    columns alone. There are usually few of them, in which case the full rows are never shuffled.
    """
    duplicate_keys = find_duplicate_keys(feed, keys, position_col)
    return filter_rejected_rows(lookup(feed, duplicate_keys, keys), keys, position_col)


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the non-null keys that occur more than once, each with its ``LAST_POSITION``."""
    return materialize(
        rows.where(~any_null(keys))
        .groupBy(*columns(keys))
        .agg(
            F.max(column(position_col)).alias(LAST_POSITION),
            F.count("*").alias("_qm_rows"),
        )
        .where(F.col("_qm_rows") > 1)
        .drop("_qm_rows")
    )


def is_rejected(keys: Sequence[str], position_col: str) -> Column:
    """Return whether a row joined to ``find_duplicate_keys`` has a null key or is superseded."""
    return any_null(keys) | is_true(column(position_col) < F.col(LAST_POSITION))


def filter_rejected_rows(
    joined: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the rows that match ``is_rejected``, with their ``problem``."""
    rejected = joined.where(is_rejected(keys, position_col)).drop(LAST_POSITION)
    return with_problem(
        rejected, F.when(any_null(keys), NULL_KEY).otherwise(SUPERSEDED)
    )


def with_problem(rows: DataFrame, problem: Column) -> DataFrame:
    """Set the ``problem`` column, preserving any existing non-null values."""
    existing_cols = ["problem"] if "problem" in rows.columns else []
    return rows.withColumn("problem", F.coalesce(*existing_cols, problem))


def combine_sources(
    sources: Sequence[Source],
    schema: StructType,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Conform several feeds to ``schema``, union them and deduplicate to one row per key.

    Rows are prioritized by source order, then by the greatest ``recency_cols`` within a source.

    Returns:
        The deduplicated rows and the rows with a null key. Both also include the ``recency_cols``
        and ``keep`` columns, which every source must have.
    """
    conformed = (
        conform_to_schema(source.rows, schema, source.mapping, [*recency_cols, *keep])
        for source in sources
    )
    ranked = (
        rows.withColumn("_qm_rank", F.lit(-rank)) for rank, rows in enumerate(conformed)
    )
    combined = reduce(DataFrame.unionByName, ranked)
    deduplicated = latest_per_key(
        combined.where(~any_null(keys)), keys, ["_qm_rank", *recency_cols]
    )
    null_key_rows = combined.where(any_null(keys)).withColumn(
        "problem", F.lit(NULL_KEY)
    )
    return deduplicated.drop("_qm_rank"), null_key_rows.drop("_qm_rank")


def find_source_conflicts(
    source_rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    source_col: str,
    priority: Sequence[str],
) -> DataFrame:
    """Find cells where sources conflict, which syncing each source in turn would keep rewriting.

    Args:
        source_rows: One row per key and source.
        keys: The key columns of the table.
        value_cols: The columns to compare. Null counts as a value.
        source_col: The column containing the source name.
        priority: Source names, highest priority first. Unlisted sources follow in byte order.

    Returns:
        The key, ``column_name``, the counts of ``sources`` and distinct ``variants``, the
        highest-priority source (``winner``), its ``winning_value`` as a string, and the number of
        sources with a different value (``dissenters``).
    """
    source_name = column(source_col)
    priority_index = F.nullif(
        F.array_position(F.lit(list(priority)), source_name), F.lit(0)
    )
    sort_key = named_struct(
        {
            "rank": F.coalesce(priority_index, F.lit(len(priority) + 1)),
            "name": source_name,
        }
    )
    display_values = {
        name: to_display_string(column(name), source_rows.schema[name].dataType)
        for name in value_cols
    }
    cells = [
        named_struct({"column_name": F.lit(name), "_qm_value": text})
        for name, text in display_values.items()
    ]
    per_variant = (
        source_rows.select(
            *columns(keys), sort_key.alias("_qm_standing"), F.inline(F.array(*cells))
        )
        .groupBy(*columns(keys), "column_name", "_qm_value")
        .agg(
            F.count("*").alias("_qm_backers"),
            F.min("_qm_standing").alias("_qm_standing"),
        )
    )
    return (
        per_variant.groupBy(*columns(keys), "column_name")
        .agg(
            F.sum("_qm_backers").alias("sources"),
            F.count("*").alias("variants"),
            F.min("_qm_standing")["name"].alias("winner"),
            F.min_by("_qm_value", "_qm_standing").alias("winning_value"),
            (F.sum("_qm_backers") - F.min_by("_qm_backers", "_qm_standing")).alias(
                "dissenters"
            ),
        )
        .where(F.col("variants") > 1)
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return pack_struct(name for name in rows.columns if name not in keys)
