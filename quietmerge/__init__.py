"""Sync large keyed tables with their sources, skipping no-op updates.

This module exports the statement-level API. For end-to-end jobs, see ``quietmerge.plans`` and
``quietmerge.streaming``.
"""

from quietmerge.operators.inserts import insert_rows
from quietmerge.operators.keyed import KeyedTable, Mutation
from quietmerge.operators.merge import merge, update_if_changed
from quietmerge.operators.statements import (
    apply_images,
    delete_rows,
    delete_where,
    rekey,
    update_where,
)
from quietmerge.sources.layout import Layout
from quietmerge.sources.table import StoredTable
from quietmerge.sources.targets import load_keyed
from quietmerge.spec import BATCH_TIME, Identity, LogSpec, TableSpec

__all__ = [
    "BATCH_TIME",
    "Identity",
    "KeyedTable",
    "Layout",
    "LogSpec",
    "Mutation",
    "StoredTable",
    "TableSpec",
    "apply_images",
    "delete_rows",
    "delete_where",
    "insert_rows",
    "load_keyed",
    "merge",
    "rekey",
    "update_if_changed",
    "update_where",
]
