"""Keyed tables and the mutations produced by applying DML statements to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.names import columns, unpack_struct
from quietmerge.spec import TableSpec

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SKIP = "skip"
UNTOUCHED = "untouched"

# Operations that modify a table.
CHANGE_OPS = (INSERT, UPDATE, DELETE)


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame paired with its table spec.

    Attributes:
        rows: The table data. Assumed to satisfy the primary key; ``plans.preflight`` checks this.
        spec: The primary key and other column roles.
        name: The table name used in error messages.
        last_identity: The high-water mark of the identity column, if tracked. Otherwise it is
            derived from ``rows``.
    """

    rows: DataFrame
    spec: TableSpec
    name: str = "the target table"
    last_identity: int | None = None

    def __post_init__(self) -> None:
        self.spec.check(self.rows.columns, self.name)

    @property
    def keys(self) -> Sequence[str]:
        """The primary key columns."""
        return self.spec.keys

    @property
    def schema(self) -> StructType:
        """The table schema with all fields nullable. The spec defines not-null constraints."""
        return self.rows.schema.toNullable()

    @property
    def key_schema(self) -> StructType:
        """The schema of the primary key."""
        return self.schema_of(self.keys)

    def schema_of(self, column_names: Sequence[str]) -> StructType:
        """Return the schema of the given columns."""
        schema = self.schema
        return StructType([schema[name] for name in column_names])

    def narrowed(self, column_names: Sequence[str]) -> KeyedTable:
        """Project the table to its key and the given regular columns to avoid reading the rest.

        Statements pack whole rows into structs, so Spark cannot always prune columns automatically.
        """
        spec = TableSpec(self.keys, nullable_keys=self.spec.nullable_keys)
        rows = self.rows.select(*columns([*self.keys, *column_names]))
        return KeyedTable(rows, spec, f"some columns of {self.name}")

    def with_rows(self, rows: DataFrame) -> KeyedTable:
        """Return a copy of this table with its data replaced by ``rows``."""
        return replace(self, rows=rows)


@dataclass(frozen=True)
class Mutation:
    """The lazily evaluated result of applying a statement to a table.

    Attributes:
        target: The table before the statement.
        classified: One row per key that exists before or after the statement. ``op`` is the
            operation, and the ``old`` and ``new`` structs are the before and after images, null
            if the row does not exist. ``skip`` marks a no-op update suppressed by change
            detection; ``untouched`` marks a row that the statement did not target.
        rejected: Rejected source rows, for statements configured to reject rows.
    """

    target: KeyedTable
    classified: DataFrame
    rejected: DataFrame | None = None

    @property
    def table(self) -> KeyedTable:
        """The table after the statement."""
        rows = self.classified.where(F.col("op") != DELETE).select("new.*")
        return replace(self.target, rows=rows, last_identity=None)

    @property
    def changes(self) -> DataFrame:
        """The change feed: ``op``, ``old`` and ``new`` for inserts, updates and deletes only."""
        return self.classified.where(F.col("op").isin(*CHANGE_OPS))

    @property
    def report(self) -> DataFrame:
        """The row count (``rows``) for each ``op`` present."""
        return self.classified.groupBy("op").agg(F.count("*").alias("rows"))

    def outcomes(self, outcome_col: str = "outcome") -> DataFrame:
        """Return every row with its operation and new values, or its old values if deleted."""
        rows = self.classified.select("op", new_or_old_row().alias("row"))
        return rows.select("row.*", F.col("op").alias(outcome_col))

    def after(
        self, callback: Callable[[DataFrame], DataFrame], ops: Sequence[str] = (UPDATE,)
    ) -> DataFrame:
        """Apply ``callback`` to the changes matching ``ops``. Skipped rows are never included."""
        return callback(self.changes.where(F.col("op").isin(*ops)))


def new_or_old_row() -> Column:
    """Return the ``new`` struct of a row pair or change, falling back to ``old`` if it is null."""
    return F.coalesce("new", "old")


def classify_change(old: Column, new: Column) -> Column:
    """Return the change type for two differing rows, at most one of which is null."""
    return F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)


def label_rows(rows: DataFrame, op: str) -> DataFrame:
    """Convert rows to the classified format, marking all as inserted, deleted or untouched."""
    row = F.struct("*")
    old = F.when(F.lit(op != INSERT), row)
    new = F.when(F.lit(op != DELETE), row)
    return rows.select(F.lit(op).alias("op"), old.alias("old"), new.alias("new"))


def flatten_changes(
    changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Flatten a change feed into the key, ``op``, and values prefixed ``old_`` and ``new_``."""
    return changes.select(
        *unpack_struct(new_or_old_row(), keys),
        "op",
        *unpack_struct("old", value_cols, "old_"),
        *unpack_struct("new", value_cols, "new_"),
    )


def flatten_new_values(
    changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Flatten a change feed into the key, ``op`` and the new values (null for deletes)."""
    return changes.select(
        *unpack_struct(new_or_old_row(), keys), "op", *unpack_struct("new", value_cols)
    )
