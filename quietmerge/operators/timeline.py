"""Skew-aware window functions that scale even when one key holds a third of the table.

Rows with hot keys are materialized once and split into consecutive chunks at sampled boundaries.
Their window is partitioned by key *and chunk*, so the chunks run in separate tasks. State needed
from other chunks, such as the last preceding value, is aggregated from the materialized rows into
one row per chunk and broadcast back. All other rows use a regular window and are read once,
regardless of how many window features are added.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quietmerge.functions.names import (
    alias_columns,
    column,
    columns,
    order_keys_for_sort,
    pack_struct,
)
from quietmerge.operators.skew import (
    SAMPLES_PER_CHUNK,
    KeyCounts,
    has_key_hash,
    join_on_keys,
    key_hash,
    sample_for_chunking,
)
from quietmerge.sources.scratch import materialize

_CHUNK = "_qm_piece"
_SORT_POSITION = "_qm_place"
_MICROSECOND_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFeature:
    """A value computed for each row from the other rows with the same key.

    Attributes:
        value: The input expression, evaluated per row.
        scan: Computes the result from the input, the window, and the carry from other chunks.
        summarize: Aggregates a chunk's inputs and positions into the value passed to other chunks.
    """

    value: Column
    scan: Callable[[Column, WindowSpec, Column], Column]
    summarize: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowFeature:
    """Build a feature for ``value`` in the previous row, null for a key's first row."""
    return WindowFeature(value, partial(_lag_or_lead, "lag"), F.max_by)


def lead_value(value: Column) -> WindowFeature:
    """Build a feature for ``value`` in the next row, null for a key's last row."""
    return WindowFeature(value, partial(_lag_or_lead, "lead"), F.min_by)


def last_before(value: Column) -> WindowFeature:
    """Build a feature for the last non-null ``value`` in the preceding rows."""

    def scan(item: Column, window: WindowSpec, outside: Column) -> Column:
        return F.coalesce(
            F.last(item, ignorenulls=True).over(_preceding_frame(window)), outside
        )

    return WindowFeature(
        value,
        scan,
        lambda item, position: F.max_by(item, F.when(item.isNotNull(), position)),
    )


def max_before(value: Column) -> WindowFeature:
    """Build a feature for the maximum ``value`` in the preceding rows."""

    def scan(item: Column, window: WindowSpec, outside: Column) -> Column:
        return F.greatest(F.max(item).over(_preceding_frame(window)), outside)

    return WindowFeature(value, scan, lambda item, _: F.max(item))


def sum_before(value: Column) -> WindowFeature:
    """Build a feature for the sum of ``value`` over the preceding rows, 0 if there are none."""

    def scan(item: Column, window: WindowSpec, outside: Column) -> Column:
        return F.zeroifnull(F.sum(item).over(_preceding_frame(window))) + F.zeroifnull(
            outside
        )

    return WindowFeature(value, scan, lambda item, _: F.sum(item))


@dataclass(frozen=True)
class Timeline:
    """Rows sorted by ``order_by`` within each key, ascending with nulls first. Create with ``of``.

    Filters and later ``look`` calls reuse the shuffle and sort of the first ``look`` call.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    _pieces: DataFrame | None = None
    _is_sorted: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        has_copies: bool = False,
        counts: KeyCounts | None = None,
    ) -> Timeline:
        """Build a timeline. ``rows`` is counted and sampled, so it should be cheap to read.

        If the key ``counts`` are given, only a materialized copy of the hot key rows is sampled.

        ``order_by`` must be unique within a key, unless ``has_copies`` declares that tied rows are
        duplicates. Duplicates end up adjacent, and very large groups are deduplicated first.
        """
        timeline = cls(rows, keys, order_by)
        sample_source = rows
        total = None
        if counts is not None:
            if counts.hot is None:
                return timeline
            sample_source = materialize(rows.where(counts.hot))
            total = counts.total
        bounds = timeline._sample_cuts(sample_source, total)
        if not bounds:
            return timeline
        is_hot = has_key_hash(keys, {bound["hash"] for bound in bounds})
        hot_rows = sample_source.where(is_hot)
        if has_copies and any(bound["among_copies"] for bound in bounds):
            # Duplicates share a sort position and cannot be split across chunks, so drop them.
            hot_rows = hot_rows.dropDuplicates([*keys, *order_by])
        chunks = timeline._cut_at(hot_rows, [bound["place"] for bound in bounds])
        return cls(rows.where(~is_hot), keys, order_by, materialize(chunks))

    @property
    def rows(self) -> DataFrame:
        """All rows, including every column added so far."""
        if self._pieces is None:
            return self._rows
        return self._rows.unionByName(self._pieces.drop(_CHUNK))

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Later window features are computed over the remaining rows only."""
        return self._map(lambda rows: rows.where(condition))

    def with_columns(self, **values: Column) -> Timeline:
        """Add or replace columns other than the key and ``order_by`` columns."""
        return self._map(lambda rows: rows.withColumns(values))

    def look(self, **features: WindowFeature) -> Timeline:
        """Add one column per window feature."""
        rows = self._scan(self._rows, features)
        chunks = self._pieces
        if chunks is not None:
            chunks = self._scan(chunks, features, self._carry(features))
        return replace(self, _rows=rows, _pieces=chunks, _is_sorted=True)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        chunks = None if self._pieces is None else transform(self._pieces)
        return replace(self, _rows=transform(self._rows), _pieces=chunks)

    def _scan(
        self,
        rows: DataFrame,
        features: Mapping[str, WindowFeature],
        carry: DataFrame | None = None,
    ) -> DataFrame:
        """Evaluate the features over a window per key, or per chunk if ``carry`` is given."""
        partition_keys = order_keys_for_sort(self.keys) + (
            [] if carry is None else [_CHUNK]
        )
        key_cols = columns(partition_keys)
        order_cols = columns(self.order_by)
        if not self._is_sorted:
            # Otherwise Spark would compute the feature inputs first and shuffle them too.
            rows = rows.repartition(*key_cols).sortWithinPartitions(
                *key_cols, *order_cols
            )
        carry_names = {name: f"_qm_carried_{name}" for name in features}
        if carry is None:
            carry_cols = dict.fromkeys(features, F.lit(None))
        else:
            carry_cols = {name: column(carry_names[name]) for name in features}
            carry = F.broadcast(carry.withColumnsRenamed(carry_names))
            rows = join_on_keys(rows, carry, partition_keys, "left", null_safe=True)
        window = Window.partitionBy(*key_cols).orderBy(*order_cols)
        results = {
            name: feature.scan(feature.value, window, carry_cols[name])
            for name, feature in features.items()
        }
        return rows.withColumns(results).drop(*carry_names.values())

    def _carry(self, features: Mapping[str, WindowFeature]) -> DataFrame:
        """For each chunk of a hot key, compute each feature's carry from the other chunks.

        There are at most two chunks per boundary, and at most about ``MAX_CHUNKS`` boundaries.
        """
        position = pack_struct(self.order_by)
        null = F.lit(None)
        window = Window.partitionBy(*columns(self.keys)).orderBy(_CHUNK)
        summaries = {
            name: feature.summarize(feature.value, position)
            for name, feature in features.items()
        }
        carry_cols = {
            name: feature.scan(column(name), window, null)
            for name, feature in features.items()
        }
        chunks = self._pieces.groupBy(_CHUNK, *columns(self.keys))
        return materialize(
            chunks.agg(*alias_columns(summaries)).withColumns(carry_cols)
        )

    def _place(self) -> Column:
        """Return the global sort position: the key hash followed by the ``order_by`` columns."""
        return pack_struct([key_hash(self.keys).alias("_qm_hash"), *self.order_by])

    def _sample_cuts(self, rows: DataFrame, total: int | None) -> list[Row]:
        """Collect every ``SAMPLES_PER_CHUNK``-th sampled position per key as a chunk boundary.

        Positions are serialized as JSON. Cold keys have no boundaries.
        """
        sample = sample_for_chunking(
            rows.select(*columns([*self.keys, *self.order_by])), total
        )
        if sample is None:
            return []
        position = F.col("place")
        window = Window.partitionBy("place._qm_hash").orderBy(position)
        return (
            sample.select(self._place().alias("place"))
            .withColumn("rank", F.row_number().over(window))
            .withColumn(
                "among_copies",
                F.lag(position, SAMPLES_PER_CHUNK // 4).over(window) == position,
            )
            .where(F.col("rank") % SAMPLES_PER_CHUNK == 0)
            .select(
                position["_qm_hash"].alias("hash"),
                F.to_json(position, _MICROSECOND_JSON).alias("place"),
                "among_copies",
            )
            .collect()
        )

    def _cut_at(self, hot_rows: DataFrame, json_bounds: Sequence[str]) -> DataFrame:
        """Assign a chunk ID to each hot row by binary search over the chunk boundaries."""
        rows = hot_rows.withColumn(_SORT_POSITION, self._place())
        position = F.col(_SORT_POSITION)
        bounds_type = ArrayType(rows.schema[_SORT_POSITION].dataType)
        json_array = F.lit(f"[{','.join(json_bounds)}]")
        bounds = F.sort_array(F.from_json(json_array, bounds_type, _MICROSECOND_JSON))

        def advance(chunk: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, chunk + step - 1) <= position, chunk + step
            ).otherwise(chunk)

        # Use a single fold, because the optimizer would expand chained columns exponentially.
        steps = F.lit(
            [1 << bit for bit in reversed(range(len(json_bounds).bit_length()))]
        )
        return rows.withColumn(_CHUNK, F.aggregate(steps, F.lit(0), advance)).drop(
            _SORT_POSITION
        )


def _lag_or_lead(
    function: str, item: Column, window: WindowSpec, outside: Column
) -> Column:
    # ``F.lag`` and ``F.lead`` accept only a literal as their default.
    return F.call_function(function, item, F.lit(1), outside).over(window)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
