"""A materialized fact-dimension join, refreshed from the change feeds of both tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import alias_columns, columns, to_column, unpack_struct
from quietmerge.operators.keyed import DELETE, KeyedTable, Mutation, new_or_old_row
from quietmerge.operators.merge import merge
from quietmerge.operators.skew import lookup
from quietmerge.sources.scratch import materialize
from quietmerge.spec import TableSpec


@dataclass(frozen=True)
class JoinView:
    """An inner join view with one row per fact whose foreign key exists in the dimension.

    Attributes:
        keys: The primary key of both the fact table and the view.
        foreign_key: Maps each foreign key column in the fact table to its dimension key column.
        values: The view's remaining columns, as expressions over the columns of both tables.
    """

    keys: Sequence[str]
    foreign_key: Mapping[str, str]
    values: Mapping[str, str | Column]

    @property
    def spec(self) -> TableSpec:
        """The table spec of the materialized view."""
        return TableSpec(self.keys, protected=())

    def of(
        self, facts: DataFrame, dimension: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the full view with its primary key, foreign key and value columns."""
        renamed_dim = dimension.withColumnsRenamed(
            {pk: fk for fk, pk in self.foreign_key.items()}
        )
        values = {name: to_column(value) for name, value in self.values.items()}
        joined_df = lookup(facts, renamed_dim, list(self.foreign_key), "inner")
        key_cols = dict.fromkeys([*self.keys, *self.foreign_key])
        return joined_df.select(
            *columns(key_cols), *alias_columns(values), *columns(keep)
        )

    def affected(self, changes: DataFrame) -> DataFrame:
        """Return the foreign keys of view rows that the dimension's ``changes`` may affect."""
        row = new_or_old_row()
        return changes.select(
            *(row[pk].alias(fk) for fk, pk in self.foreign_key.items())
        )

    def stale_keys(
        self, facts: DataFrame, fact_changes: DataFrame, dimension_changes: DataFrame
    ) -> DataFrame:
        """Return the view keys that may be stale after any number of changes to either table.

        ``facts`` is the current snapshot. Earlier snapshots are not needed, because a fact that no
        longer references a changed dimension row already appears in ``fact_changes``.
        """
        changed_dim_keys = materialize(self.affected(dimension_changes).distinct())
        affected_facts = lookup(
            facts, changed_dim_keys, list(self.foreign_key), "left_semi"
        )
        changed_fact_keys = fact_changes.select(
            *unpack_struct(new_or_old_row(), self.keys)
        )
        return changed_fact_keys.union(
            affected_facts.select(*columns(self.keys))
        ).distinct()

    def refresh(
        self, target: KeyedTable, facts: DataFrame, changes: DataFrame
    ) -> Mutation:
        """Rejoin only the changed dimension rows, skipping changes that do not affect the view.

        ``changes`` must have at most one row per key, and ``facts`` must match the previous run.
        """
        changed_dim = changes.select(new_or_old_row(), F.col("op") == DELETE).toDF(
            "row", "_qm_gone"
        )
        source = self.of(
            facts, changed_dim.select("row.*", "_qm_gone"), keep=["_qm_gone"]
        )
        return merge(target, source, delete_when="_qm_gone", validate=False)
