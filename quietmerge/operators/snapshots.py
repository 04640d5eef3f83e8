"""Process periodic full snapshots of a table, where a missing row implies a delete."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import (
    any_null,
    column,
    columns,
    pack_struct,
    quoted,
    unpack_struct,
)
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.conform import cast_columns
from quietmerge.operators.feeds import (
    LAST_POSITION,
    accepted_rows,
    is_rejected,
    latest_per_key,
    filter_rejected_rows,
    find_duplicate_keys,
)
from quietmerge.operators.keyed import DELETE, classify_change
from quietmerge.operators.skew import join_on_keys, reduce_hot_keys
from quietmerge.sources.scratch import collect_bounded, materialize, create_literal_df

# Over forty years of four-hourly snapshots. Limits the size of the calendar and each key's window.
MAX_DELIVERIES = 100_000


@dataclass(frozen=True)
class SnapshotBatch:
    """The raw rows of several full snapshots of one table.

    Within a snapshot, rows with a null key are dropped and duplicate keys keep their last row.

    Attributes:
        rows: The rows of all snapshots.
        keys: The table's key columns.
        time: The ``timestamp_ntz`` column that identifies and orders the snapshots.
        position: A unique column, such as a line number, that orders rows within a snapshot.
        repeats: The duplicate keys of each snapshot, populated by ``separated``.
    """

    rows: DataFrame
    keys: Sequence[str]
    time: str = "delivered_at"
    position: str = "line_no"
    repeats: DataFrame | None = None

    @cached_property
    def calendar(self) -> dict[datetime, bool]:
        """Map each snapshot time, oldest first, to whether it has a row with a non-null key."""
        validity = self.rows.groupBy(column(self.time)).agg(
            F.bool_or(~any_null(self.keys))
        )
        return dict(sorted(collect_bounded(validity, MAX_DELIVERIES, "deliveries")))

    @property
    def times(self) -> list[datetime]:
        """Valid snapshot times, oldest first. An empty snapshot never implies a mass delete."""
        return [time for time, is_valid in self.calendar.items() if is_valid]

    def without(self, times: Collection[datetime]) -> SnapshotBatch:
        """Return a batch that excludes the snapshots at ``times``."""
        if not times:
            return self
        literals = ", ".join(f"TIMESTAMP_NTZ '{time.isoformat()}'" for time in times)
        return replace(
            self, rows=self.rows.where(f"{quoted(self.time)} NOT IN ({literals})")
        )

    def keyed_as(self, key_schema: StructType) -> SnapshotBatch:
        """Cast the key columns to the table's types, since keys must be unique after casting."""
        rows = cast_columns(self.rows, key_schema)
        return self if rows is self.rows else replace(self, rows=rows, repeats=None)

    def separated(self) -> SnapshotBatch:
        """Materialize the batch partitioned by snapshot, and precompute its duplicate keys.

        Reading a snapshot then scans only its own partition and needs no aggregation.
        """
        if self.repeats is not None:
            return self
        rows = materialize(self.rows, partition_by=[self.time])
        duplicate_keys = find_duplicate_keys(
            rows, [self.time, *self.keys], self.position
        )
        return replace(self, rows=rows, repeats=duplicate_keys)

    def at(self, time: datetime | None) -> DataFrame:
        """Return the snapshot at ``time``, deduplicated by key, or no rows for ``None``."""
        if self.repeats is None:
            return accepted_rows(self.raw_at(time), self.keys, self.position)
        is_accepted = ~is_rejected(self.keys, self.position)
        return self._beside_repeats(time).where(is_accepted).drop(LAST_POSITION)

    def as_of(self, time: datetime) -> DataFrame:
        """Return the latest snapshot at or before ``time``, or no rows if there is none."""
        return self.at(max((ts for ts in self.times if ts <= time), default=None))

    def raw_at(self, time: datetime | None) -> DataFrame:
        """Return all rows of the snapshot at ``time``, as received."""
        return self.rows.where(
            F.lit(False)
            if time is None
            else column(self.time) == timestamp_ntz_literal(time)
        )

    def rejected_at(self, time: datetime) -> DataFrame:
        """Return the rejected rows of the snapshot at ``time``, with the reason in ``problem``."""
        return filter_rejected_rows(
            self.separated()._beside_repeats(time), self.keys, self.position
        )

    def pairs(
        self, value_cols: Sequence[str], baseline: DataFrame | None = None
    ) -> DataFrame:
        """Pair each snapshot's rows with the previous snapshot's, using ``baseline`` for the first.

        Returns one row per snapshot and key present in it or its predecessor, with the time, the
        key, and ``old`` and ``new`` structs of the key and ``value_cols`` (null where the key is
        absent). A single window covers all snapshots, with at most one row per key and snapshot.
        """
        time = F.col("_qm_at")
        next_time = F.col("_qm_next_at")
        row = F.col("_qm_row")
        window = Window.partitionBy(*columns(self.keys)).orderBy(time)
        previous_row = F.when(
            F.lag(next_time).over(window) == time, F.lag(row).over(window)
        )
        is_missing_from_next = ~F.lead(time).over(window).eqNullSafe(next_time)
        windowed = self._sightings(value_cols, baseline).withColumns(
            {"_qm_previous": previous_row, "_qm_vanishes": is_missing_from_next}
        )

        def build_pair(snapshot_time: Column, old: Column, new: Column) -> Column:
            return F.struct(
                snapshot_time.alias(self.time), old.alias("old"), new.alias("new")
            )

        upsert_pair = build_pair(time, F.col("_qm_previous"), row)
        delete_pair = build_pair(
            F.when(F.col("_qm_vanishes"), next_time), row, F.lit(None)
        )
        exploded = windowed.select(
            *columns(self.keys), F.inline(F.array(upsert_pair, delete_pair))
        )
        return exploded.where(column(self.time).isNotNull())

    def changes(
        self, detector: ChangeDetector, baseline: DataFrame | None = None
    ) -> DataFrame:
        """Return the change feed across snapshots: the ``pairs`` that differ, with their ``op``."""
        old, new = F.col("old"), F.col("new")
        pairs = self.pairs([field.name for field in detector.fields], baseline)
        return pairs.where(detector.state_differs()).select(
            *columns([self.time, *self.keys]),
            classify_change(old, new).alias("op"),
            old,
            new,
        )

    def history(self, detector: ChangeDetector) -> DataFrame:
        """Build SCD Type 2 history. A missing key closes its version; unchanged rows add none."""
        time = column(self.time)
        next_change = F.lead(time).over(
            Window.partitionBy(*columns(self.keys)).orderBy(time)
        )
        return (
            self.changes(detector)
            .withColumn("valid_to", next_change)
            .where(F.col("op") != DELETE)
            .select(
                *columns(self.keys),
                time.alias("valid_from"),
                "valid_to",
                F.col("valid_to").isNull().alias("is_current"),
                *unpack_struct("new", [field.name for field in detector.fields]),
            )
        )

    def _beside_repeats(self, time: datetime | None) -> DataFrame:
        # Both sides are materialized, so Spark broadcasts the duplicate keys if there are few, and
        # can otherwise split a skewed partition.
        return self.raw_at(time).join(self.repeats, [self.time, *self.keys], "left")

    def _sightings(
        self, value_cols: Sequence[str], baseline: DataFrame | None
    ) -> DataFrame:
        """Return one row per key and snapshot, with the next snapshot's time.

        Baseline rows have a null snapshot time.
        """
        intervals = list(pairwise([None, *self.times, None]))
        schema = "_qm_at timestamp_ntz, _qm_next_at timestamp_ntz"
        calendar = create_literal_df(self.rows.sparkSession, intervals, schema)
        row = pack_struct([*self.keys, *value_cols]).alias("_qm_row")
        keys = columns(self.keys)
        last_row = F.max_by(row, column(self.position)).alias("_qm_row")
        rows = self.rows.where(~any_null(self.keys)).withColumn(
            "_qm_at", column(self.time)
        )

        def add_next_time(df: DataFrame) -> DataFrame:
            return join_on_keys(
                df, F.broadcast(calendar), ["_qm_at"], "inner", null_safe=True
            )

        def deduplicate_per_snapshot(hot_rows: DataFrame) -> DataFrame:
            return latest_per_key(hot_rows, ["_qm_at", *self.keys], [self.position])

        if baseline is not None:
            deduplicated = rows.groupBy(*keys, "_qm_at").agg(last_row)
            baseline_rows = baseline.select(*keys, row)
            return add_next_time(
                deduplicated.unionByName(baseline_rows, allowMissingColumns=True)
            )
        # With no union in between, the aggregation and the window share one shuffle and one sort.
        # Join before the shuffle so that the sort tasks need no memory for the join.
        rows = add_next_time(reduce_hot_keys(rows, self.keys, deduplicate_per_snapshot))
        return (
            rows.repartition(*keys)
            .groupBy(*keys, "_qm_at", "_qm_next_at")
            .agg(last_row)
        )
