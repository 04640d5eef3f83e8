"""Materialized aggregates that write only the changed groups on refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import (
    alias_columns,
    any_null,
    any_of,
    column,
    columns,
    to_column,
)
from quietmerge.operators.conform import conform_to_schema
from quietmerge.operators.keyed import KeyedTable, Mutation
from quietmerge.operators.merge import merge
from quietmerge.operators.skew import join_on_keys
from quietmerge.sources.scratch import materialize
from quietmerge.spec import TableSpec


@dataclass(frozen=True)
class Rollup:
    """An aggregate with one row per group.

    Use decimals for monetary sums. Floating-point sums depend on the order of addition and would
    cause spurious changes on every refresh.

    Attributes:
        keys: The grouping columns, which form the primary key of the rollup table.
        figures: Maps each measure column to its aggregate expression.
        null_groups: Whether to include facts with a null in the grouping key.
    """

    keys: Sequence[str]
    figures: Mapping[str, str | Column]
    null_groups: bool = False

    @property
    def spec(self) -> TableSpec:
        """The table spec of the materialized rollup."""
        return TableSpec(self.keys, protected=(), nullable_keys=self.null_groups)

    def of(self, facts: DataFrame) -> DataFrame:
        """Aggregate ``facts`` by the grouping columns."""
        agg_exprs = {name: to_column(expr) for name, expr in self.figures.items()}
        filtered_facts = (
            facts if self.null_groups else facts.where(~any_null(self.keys))
        )
        return filtered_facts.groupBy(*columns(self.keys)).agg(
            *alias_columns(agg_exprs)
        )

    def touched(
        self, entries: DataFrame, new_entries: DataFrame, fact_keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the groups that ``new_entries`` may affect and all ``entries`` for their facts.

        A newer entry for a fact supersedes the earlier ones, so their groups are also affected.
        """
        group_cols = columns(self.keys)
        fact_key_cols = columns(fact_keys)

        def get_entries(facts: DataFrame) -> DataFrame:
            distinct_keys = materialize(facts.select(*fact_key_cols).distinct())
            return entries.join(distinct_keys, list(fact_keys), "left_semi")

        affected_groups = materialize(
            get_entries(new_entries).select(*group_cols).distinct()
        )
        return affected_groups, get_entries(self.within(entries, affected_groups))

    def within(self, facts: DataFrame, groups: DataFrame) -> DataFrame:
        """Filter ``facts`` to the given ``groups``, which should be distinct and materialized."""
        return join_on_keys(facts, groups, self.keys, "left_semi", self.null_groups)

    def refresh(self, target: KeyedTable, facts: DataFrame) -> Mutation:
        """Insert new groups, update changed groups and delete groups that no longer exist."""
        return merge(target, self.of(facts), delete_missing=True, validate=False)


@dataclass(frozen=True)
class IncrementalRollup:
    """A rollup of counts and sums that is maintained incrementally, without rescanning all facts.

    Each sum has a ``<name>_terms`` column counting its non-null inputs, so that the sum can be
    reset to null when the last of them is removed.

    Attributes:
        keys: The grouping columns.
        count: The name of the column holding each group's row count.
        sums: Maps each sum column to the expression to sum, which must have an exact numeric type.
        null_groups: Whether to include facts with a null in the grouping key.
    """

    keys: Sequence[str]
    count: str
    sums: Mapping[str, str | Column] = field(default_factory=dict)
    null_groups: bool = False

    @property
    def spec(self) -> TableSpec:
        """The table spec of the materialized rollup."""
        return self._rollup(sign=1).spec

    def of(self, facts: DataFrame) -> DataFrame:
        """Compute the counts and sums of ``facts`` for each group."""
        return self._rollup(sign=1).of(facts)

    def difference(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        """Return the net delta per group for added and removed facts, omitting unchanged groups."""
        increments = self.of(added)
        decrements = self._rollup(sign=-1).of(removed)
        deltas = conform_to_schema(
            self._add_up(increments.unionByName(decrements)), increments.schema
        )
        return deltas.where(
            any_of(column(name) != 0 for name in self._rollup(sign=1).figures)
        )

    def add(self, target: KeyedTable, deltas: DataFrame) -> Mutation:
        """Add ``deltas`` (net changes or totals of new facts) and delete any emptied groups."""
        totals = self._add_up(target.rows.unionByName(deltas)).withColumns(
            {
                name: F.when(column(f"{name}_terms") > 0, column(name))
                for name in self.sums
            }
        )
        return merge(
            target, totals, delete_when=column(self.count) == 0, validate=False
        )

    def _rollup(self, sign: int) -> Rollup:
        agg_exprs = {self.count: F.count("*")}
        for name, value_expr in self.sums.items():
            agg_exprs |= {
                name: F.sum(to_column(value_expr)),
                f"{name}_terms": F.count(to_column(value_expr)),
            }
        signed_exprs = {
            name: expr if sign > 0 else -expr for name, expr in agg_exprs.items()
        }
        return Rollup(self.keys, signed_exprs, self.null_groups)

    def _add_up(self, partial_aggs: DataFrame) -> DataFrame:
        sums = {
            name: F.sum(column(name))
            for name in partial_aggs.columns
            if name not in self.keys
        }
        return partial_aggs.groupBy(*columns(self.keys)).agg(*alias_columns(sums))


def pivot_sums_by_slot(
    facts: DataFrame,
    keys: Sequence[str],
    slot: Column,
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot ``facts`` to one row per non-null key, summing ``value_col`` into ``output_cols``.

    ``slot`` is each fact's zero-based index into ``output_cols``. A fact with an out-of-range slot
    still produces a row for its key. Sums with no non-null inputs are null.
    """
    pivot_index = (
        F.when(slot.between(0, len(output_cols) - 1), slot).otherwise(-1).cast("int")
    )
    return (
        facts.where(~any_null(keys))
        .withColumn("_qm_slot", pivot_index)
        .groupBy(*columns(keys))
        .pivot("_qm_slot", list(range(len(output_cols))))
        .agg(F.sum(column(value_col)))
        .toDF(*keys, *output_cols)
    )
