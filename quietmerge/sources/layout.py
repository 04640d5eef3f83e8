"""Partitioning schemes for stored tables. Partitions are the unit a write keeps or rewrites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from quietmerge.errors import SpecError
from quietmerge.functions.names import column

# Length of the ISO date prefix that identifies each period.
PERIOD_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}

READABLE_NAME_LENGTH = 24


@dataclass(frozen=True)
class Layout:
    """Assigns each row to a partition. A good layout co-locates rows that change together.

    Attributes:
        kind: ``value`` creates one partition per distinct value of ``columns``; ``day``, ``month``
            and ``year`` one per period of a time column; ``hash`` a fixed number of ``buckets``.
        columns: The columns to partition by. If empty, the table has a single partition.
        buckets: The number of partitions in a ``hash`` layout.
    """

    kind: str = "value"
    columns: Sequence[str] = ()
    buckets: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))
        if (
            self.kind not in ("value", "hash", *PERIOD_PREFIX_LENGTHS)
            or self.buckets < 1
        ):
            raise SpecError(f"{self} is not a valid layout")

    @classmethod
    def by_value(cls, *columns: str) -> Layout:
        """Partition by exact value. Nulls, empty strings and spelling variants are all distinct."""
        return cls("value", columns)

    @classmethod
    def by_period(cls, period: str, time_column: str) -> Layout:
        """Partition by the ``day``, ``month`` or ``year`` of a date or timestamp column."""
        return cls(period, (time_column,))

    @classmethod
    def by_hash(cls, *columns: str, buckets: int) -> Layout:
        """Partition into evenly sized hash buckets, for tables whose changes do not cluster."""
        return cls("hash", columns, buckets)

    def partition(self, schema: StructType, row: Column | None = None) -> Column:
        """Return a row's partition name, which is never null and is safe on any file system.

        Values are read from the struct ``row`` if given, otherwise from top-level columns.
        """
        values = [column(name) if row is None else row[name] for name in self.columns]
        if not values:
            return F.lit("all")
        if self.kind == "hash":
            return F.pmod(F.xxhash64(*values), F.lit(self.buckets)).cast("string")
        data_types = [schema[name].dataType for name in self.columns]
        name_parts = map(self._name_of, values, data_types)
        return F.concat_ws(
            "_", *(F.coalesce(part, F.lit("null")) for part in name_parts)
        )

    def ends_before(self, partition: str, cutoff_date: date) -> bool:
        """Return whether a partition covers a period that ends by the start of ``cutoff_date``."""
        if self.kind not in PERIOD_PREFIX_LENGTHS or not partition[0].isdigit():
            return False
        prefix_length = PERIOD_PREFIX_LENGTHS[self.kind]
        return partition[:prefix_length] < cutoff_date.isoformat()[:prefix_length]

    def _name_of(self, value: Column, data_type: DataType) -> Column:
        if self.kind in PERIOD_PREFIX_LENGTHS:
            if isinstance(data_type, TimestampType):
                # Normalize to UTC so writers in different time zones assign the same partition.
                value = F.convert_timezone(None, F.lit("UTC"), value)
            day = value.cast("date")
            return (day if self.kind == "day" else F.trunc(day, self.kind)).cast(
                "string"
            )
        if isinstance(data_type, (IntegralType, BooleanType, DateType)):
            return value.cast("string")
        digest = F.when(value.isNotNull(), F.hex(F.xxhash64(value)))
        if not isinstance(data_type, StringType):
            return digest
        prefix = F.regexp_replace(
            F.left(value, F.lit(READABLE_NAME_LENGTH)), "[^0-9A-Za-z]", ""
        )
        return F.concat(prefix, F.lit("-"), digest)
