"""Shared helpers for reading documents and preserving input columns in corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import alias_columns, column, pack_struct, named_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_COLUMN = "row"

# Composite document key. ``edition`` is a hash of the text that distinguishes rows sharing an ID.
DOCUMENT_KEY_COLUMNS = ["doc_id", "edition"]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> dict[str, Column]:
    """Return the expressions for ``DOCUMENT_KEY_COLUMNS``."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "edition": F.xxhash64(text_or_empty()),
    }


def select_documents_with_id(docs_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the document key, text and ``extra_cols`` from rows with a non-null ``doc_id``."""
    columns = {**document_key(), "text": text_or_empty(), **extra_cols}
    return docs_df.where(F.col("doc_id").isNotNull()).select(*alias_columns(columns))


def with_packed_row(docs_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each input row into a struct to avoid name collisions, and add ``extra_cols``."""
    return docs_df.select(
        pack_struct(docs_df.columns).alias(ROW_COLUMN), *alias_columns(extra_cols)
    )


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``with_packed_row`` struct and add ``result_cols``, replacing same-named columns."""
    original_cols = {
        name.lower() if name.lower() in result_cols else name: F.col(ROW_COLUMN)[name]
        for name in rows.schema[ROW_COLUMN].dataType.names
    }
    return rows.select(*alias_columns(original_cols | result_cols))


def with_columns_computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression in ``values`` only once.

    Catalyst inlines projections into filters during predicate pushdown. A generator prevents this.
    """
    # A generator drops unused inputs by position, so pruning ``ROW_COLUMN`` would shift later ones.
    reordered_df = rows.select(
        *sorted(rows.columns, key=lambda name: name == ROW_COLUMN)
    )
    passthrough_cols = [name for name in rows.columns if name not in values]
    return reordered_df.select(
        *passthrough_cols, F.inline(F.array(named_struct(values)))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
