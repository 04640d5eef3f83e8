"""Refresh stored rollups and materialized joins, writing only the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietmerge.errors import SpecError
from quietmerge.functions.names import unpack_struct
from quietmerge.operators.join_view import JoinView
from quietmerge.operators.merge import merge
from quietmerge.operators.rollup import Rollup
from quietmerge.sources.layout import Layout
from quietmerge.sources.manifest import Progress
from quietmerge.sources.scratch import materialize
from quietmerge.sources.table import WriteResult, StoredTable


def refresh_rollup(
    path: str,
    rollup: Rollup,
    facts: DataFrame,
    layout: Layout | None = None,
    progress: Progress | None = None,
) -> WriteResult:
    """Aggregate all ``facts`` and merge the result into a stored rollup, created on first use."""
    spark = facts.sparkSession
    if not StoredTable.exists(spark, path):
        options = {"progress": progress, "validate": False}
        new_table = StoredTable.create(
            path, rollup.of(facts), rollup.spec, layout, **options
        )
        return WriteResult.of(new_table)
    table = StoredTable.open(spark, path)
    return table.write(rollup.refresh(table.keyed, facts), progress)


def refresh_groups(
    path: str, rollup: Rollup, facts: DataFrame, groups: DataFrame
) -> WriteResult:
    """Recompute only the given ``groups`` of a stored rollup; see ``Rollup.touched``.

    ``facts`` must contain every fact row for those groups, and may contain others.
    """
    table = StoredTable.open(facts.sparkSession, path)
    return table.write(
        rollup.refresh(table.matching(groups), rollup.within(facts, groups))
    )


def refresh_rollup_incrementally(
    path: str, rollup: Rollup, source: StoredTable, layout: Layout | None = None
) -> WriteResult:
    """Refresh a rollup of a stored table, recomputing only the groups affected by its changes.

    The rollup checkpoints the last processed version of ``source``, so it can catch up on any
    number of writes. A full refresh runs on first use and after a bulk load.
    """
    progress = {"source_version": source.version}
    if not StoredTable.exists(source.spark, path):
        return refresh_rollup(path, rollup, source.rows(), layout, progress)
    table = StoredTable.open(source.spark, path)
    checkpoint = table.progress["source_version"]
    if checkpoint >= source.version:
        return WriteResult.of(table, counts={})
    if _has_change_feed_gap(source, checkpoint):
        return refresh_rollup(path, rollup, source.rows(), layout, progress)

    row_images = source.changes(checkpoint).select(
        F.explode(F.array("old", "new")).alias("row")
    )
    groups = materialize(
        row_images.dropna().select(*unpack_struct("row", rollup.keys)).distinct()
    )
    mutation = rollup.refresh(table.matching(groups), source.matching(groups).rows)
    return table.write(mutation, progress)


def refresh_join_view(
    path: str, view: JoinView, facts: DataFrame, changes: DataFrame
) -> WriteResult:
    """Propagate dimension table ``changes`` to the materialized view."""
    table = StoredTable.open(facts.sparkSession, path)
    changes = materialize(changes)
    return table.write(
        view.refresh(table.matching(view.affected(changes)), facts, changes)
    )


def refresh_join_incrementally(
    path: str,
    view: JoinView,
    facts: StoredTable,
    dimension: StoredTable,
    layout: Layout | None = None,
) -> WriteResult:
    """Refresh the join of two stored tables, recomputing only the rows affected by their changes.

    The view checkpoints the last processed version of each table, so it can catch up on any number
    of writes to either or both. A full refresh runs on first use and after a bulk load.
    """
    progress = {"facts_version": facts.version, "dimension_version": dimension.version}
    if not StoredTable.exists(facts.spark, path):
        initial_df = view.of(facts.rows(), dimension.rows())
        options = {"progress": progress}
        new_table = StoredTable.create(
            path, initial_df, view.spec, layout, validate=False, **options
        )
        return WriteResult.of(new_table)
    table = StoredTable.open(facts.spark, path)
    facts_checkpoint, dim_checkpoint = (table.progress[name] for name in progress)
    if facts_checkpoint >= facts.version and dim_checkpoint >= dimension.version:
        return WriteResult.of(table, counts={})
    if facts_checkpoint > facts.version or dim_checkpoint > dimension.version:
        raise SpecError(f"{path} already reflects a later version of one of its tables")

    target, facts_df = table.keyed, facts.rows()
    if not (
        _has_change_feed_gap(facts, facts_checkpoint)
        or _has_change_feed_gap(dimension, dim_checkpoint)
    ):
        feeds = facts.changes(facts_checkpoint), dimension.changes(dim_checkpoint)
        stale_keys = materialize(view.stale_keys(facts_df, *feeds))
        target = table.matching(stale_keys)
        facts_df = materialize(facts.matching(stale_keys).rows)
    joined_df = view.of(facts_df, dimension.rows())
    return table.write(
        merge(target, joined_df, delete_missing=True, validate=False), progress
    )


def _has_change_feed_gap(table: StoredTable, since: int) -> bool:
    return any(manifest.bulk_load for manifest in table.history(since + 1))
