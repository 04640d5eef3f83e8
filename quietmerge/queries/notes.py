"""Queries on database object notes, with an identity key, a default timestamp and reply threads.

``note_images`` holds the before (``deleted``) and after (``inserted``) row images of one statement.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.explain import find_stale_images
from quietmerge.operators.hierarchy import (
    find_descendants,
    find_roots,
    renumber_threads,
)
from quietmerge.operators.inserts import assign_identity, insert_rows
from quietmerge.operators.rollup import Rollup
from quietmerge.operators.skew import lookup
from quietmerge.operators.statements import (
    delete_rows,
    delete_where,
    find_inserted_rows,
    find_deleted_rows,
)
from quietmerge.plans.statements import apply_statement, run_statement
from quietmerge.plans.sync import sync_delivery
from quietmerge.plans.views import refresh_rollup
from quietmerge.queries.tables import keyed, read, create_scratch_copy
from quietmerge.sources.layout import Layout
from quietmerge.sources.scratch import materialize, create_scratch_folder

IMPORT_TIME = datetime(2024, 3, 2)
RECENT_FROM = datetime(2024, 2, 1)
PURGE_ALL_BEFORE = datetime(2022, 9, 1)
PURGE_EMPTY_BEFORE = datetime(2023, 9, 1)

THREADS = Rollup(
    keys=["root_id"],
    figures={
        "kind": "max(kind)",
        "note_count": "count(*)",
        "max_depth": "CAST(max(depth) AS INT)",
        "last_created": "max(created)",
    },
)


def note_apply_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the statement, skipping no-op updates; return the resulting notes and outcomes."""
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    inserted, deleted = _load_row_images(spark, sf_dir)
    result = apply_statement(
        notes.path,
        inserted,
        deleted,
        order_by=["image_no"],
        quarantine=f"{notes.path}_quarantine",
    )
    return result.outcomes(deleted.select("note_id").distinct())


def note_update_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the after images as an unfiltered bulk update; return only the updated notes.

    ``audit_only`` flags notes that differed only in ``created``, which is never overwritten.
    """
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    inserted, _ = _load_row_images(spark, sf_dir)
    result = sync_delivery(
        notes.path, inserted, position="image_no", insert_missing=False
    )
    return result.changes.selectExpr("new.*", "old <=> new AS audit_only")


def note_stale_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stale before images that would cause lost updates if the statement ran."""
    _, deleted = _load_row_images(spark, sf_dir)
    stale = find_stale_images(keyed(spark, sf_dir, "notes"), deleted)
    changed_columns = F.array_join("changed_columns", ",").alias("changed_columns")
    return stale.select("image_no", "note_id", "problem", changed_columns)


def note_insert_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert each feed row as a note with the next identity value; return the inserted notes."""
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    drafts = read(spark, sf_dir, "source_feeds").selectExpr(
        "row_no AS note_id", "sku AS object_id", "details AS note", "sent_at", "row_no"
    )
    with_ids = assign_identity(
        notes.keyed, drafts, [F.asc_nulls_last("sent_at"), "row_no"]
    )
    insert = insert_rows(
        notes.keyed,
        with_ids,
        keep_identity=True,
        batch_time=IMPORT_TIME,
        validate=False,
    )
    inserted = notes.write(insert).changes.select("new.*")
    return inserted.join(with_ids.select("note_id", "row_no"), "note_id")


def note_identity_no_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the recent notes, import the new ones, then delete and reimport those.

    Identity values are never reused, so a reply to a deleted note stays an ``orphan``.
    """
    target = keyed(spark, sf_dir, "notes")
    run = partial(run_statement, spark, create_scratch_copy(target).path)
    inserted, deleted = _load_row_images(spark, sf_dir)
    drafts = materialize(
        find_inserted_rows(
            target, inserted.where(F.col("created").isNotNull()), deleted
        )
    )
    import_drafts = partial(
        insert_rows, rows=drafts, order_by=["image_no"], validate=False
    )

    run(
        partial(
            delete_where,
            condition=F.col("created") >= timestamp_ntz_literal(RECENT_FROM),
        )
    )
    imported_ids = run(import_drafts).changes.select("new.note_id")
    run(lambda table: delete_rows(table, imported_ids))
    notes = run(import_drafts).table.rows()

    parents = notes.selectExpr("note_id AS parent_note_id", "true AS has_parent")
    is_orphan = F.isnotnull("parent_note_id") & F.isnull("has_parent")
    return lookup(notes, parents, ["parent_note_id"]).select(
        *notes.columns, is_orphan.alias("orphan")
    )


def note_thread_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the statement's new notes, remapping parent references from draft to assigned IDs."""
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    inserted, deleted = _load_row_images(spark, sf_dir)
    drafts = find_inserted_rows(
        notes.keyed, inserted.where(F.col("created").isNotNull()), deleted
    )
    remapped = materialize(
        renumber_threads(notes.keyed, drafts, "parent_note_id", "image_no")
    )
    notes.write(insert_rows(notes.keyed, remapped, keep_identity=True, validate=False))
    return remapped.select("image_no", "draft_id", "note_id", "parent_note_id", "link")


def note_delete_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge expired notes, with shorter retention for empty ones; return the remaining notes."""
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    created = F.col("created")
    is_expired = created < timestamp_ntz_literal(PURGE_ALL_BEFORE)
    is_expired_empty = (F.col("note") == "") & (
        created < timestamp_ntz_literal(PURGE_EMPTY_BEFORE)
    )
    return notes.write(
        delete_where(notes.keyed, is_expired | is_expired_empty)
    ).table.rows()


def note_cascade_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cascade the statement's deletes to all descendant replies; return the deleted notes."""
    notes = create_scratch_copy(keyed(spark, sf_dir, "notes"))
    direct_deletes = find_deleted_rows(notes.keyed, *_load_row_images(spark, sf_dir))
    all_deletes = find_descendants(
        notes.keyed.rows, "note_id", "parent_note_id", direct_deletes
    )
    notes.write(delete_rows(notes.keyed, all_deletes))
    return all_deletes.selectExpr(
        "note_id", "ancestor AS cause_id", "int(distance) AS distance"
    )


def note_thread_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one rollup row per thread, treating orphans and cycles as separate thread kinds."""
    notes = read(spark, sf_dir, "notes")
    roots = find_roots(notes, "note_id", "parent_note_id").withColumnRenamed(
        "root", "root_id"
    )
    path = f"{create_scratch_folder(spark, 'job')}/note_threads"
    layout = Layout.by_period("year", "last_created")
    return refresh_rollup(
        path, THREADS, roots.join(notes, "note_id"), layout
    ).table.rows()


def _load_row_images(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the statement's row images as ``(inserted, deleted)``."""
    images = read(spark, sf_dir, "note_images")
    return images.where(F.col("side") == "inserted"), images.where(
        F.col("side") == "deleted"
    )
