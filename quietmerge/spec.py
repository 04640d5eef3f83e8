"""Specs that declare the column roles of tables and write logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from quietmerge.errors import MissingKeyError, SpecError

# Columns that an update never assigns, unless a spec overrides ``protected``.
AUDIT_COLUMNS = ("created", "modified")

# A column default for the statement's timestamp, which is the same for all of its rows.
BATCH_TIME = "localtimestamp()"


@dataclass(frozen=True)
class Identity:
    """An auto-increment column with the values ``seed``, ``seed + step`` and so on."""

    column: str
    seed: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise SpecError(
                f"identity column {self.column!r} needs a step other than 0"
            )

    def furthest(self, *values: int | None) -> int | None:
        """Return the value that would be generated last, or ``None`` if all values are ``None``."""
        non_null = [value for value in values if value is not None]
        return (max if self.step > 0 else min)(non_null, default=None)


@dataclass(frozen=True)
class TableSpec:
    """The primary key of a table and the roles of its other columns.

    Only columns with special roles are declared. The columns to compare, assign and insert are
    derived from the table's schema on every call, so new columns are included automatically.

    Attributes:
        keys: The primary key, one or more columns.
        identity: An auto-increment column populated on insert. Supplied values are discarded.
        computed: SQL expressions over the row, evaluated whenever it is written.
        defaults: SQL expressions, or ``BATCH_TIME``, for columns that an insert omits.
        not_null: Non-key columns with a NOT NULL constraint.
        protected: Columns that an update compares but never assigns. Names missing from the table
            are ignored.
        ignore: Columns excluded from change detection.
        stamped: Columns set to the batch time by every insert and effective update.
        collations: The collation used to compare each column; see ``functions.compare``.
        nullable_keys: Treat null as a distinct key value, as in the grouping keys of a rollup.
    """

    keys: Sequence[str]
    identity: Identity | None = None
    computed: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    not_null: Sequence[str] = ()
    protected: Sequence[str] = AUDIT_COLUMNS
    ignore: Sequence[str] = ()
    stamped: Sequence[str] = ()
    collations: Mapping[str, str] = field(default_factory=dict)
    nullable_keys: bool = False

    def __post_init__(self) -> None:
        _normalize_names(self, "keys", "not_null", "protected", "ignore", "stamped")

    @property
    def generated(self) -> tuple[str, ...]:
        """Columns that are populated automatically, regardless of any supplied values."""
        identity = (self.identity.column,) if self.identity else ()
        return (*identity, *self.computed, *self.stamped)

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that must not be null in a stored row."""
        keys = () if self.nullable_keys else self.keys
        return tuple(dict.fromkeys((*keys, *self.not_null)))

    @property
    def has_identity_key(self) -> bool:
        """Whether the primary key includes the identity column."""
        return self.identity is not None and self.identity.column in self.keys

    def compared(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` used to detect whether an update changes a row."""
        return _exclude_columns(columns, *self.keys, *self.generated, *self.ignore)

    def assigned(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` that an effective update takes from the proposed row."""
        return _exclude_columns(columns, *self.keys, *self.generated, *self.protected)

    def inserted(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` that an insert takes from the proposed row."""
        return _exclude_columns(columns, *self.generated)

    def check(self, columns: Sequence[str], table_name: str) -> None:
        """Validate the primary key declaration and check that the declared columns exist."""
        if not self.keys:
            raise MissingKeyError(f"{table_name} declares no primary key")
        declared = (
            *self.keys,
            *self.generated,
            *self.defaults,
            *self.not_null,
            *self.ignore,
        )
        if missing := _exclude_columns((*declared, *self.collations), *columns):
            raise SpecError(f"{table_name} lacks the declared columns {missing}")
        if derived := [
            key for key in self.keys if key in (*self.computed, *self.stamped)
        ]:
            raise SpecError(
                f"the key of {table_name} holds computed or stamped columns {derived}"
            )

    def to_dict(self) -> dict[str, Any]:
        """Return the spec as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> TableSpec:
        """Build a spec from the output of ``to_dict``. Omitted fields use their defaults."""
        identity = values.get("identity")
        return cls(
            **{
                "keys": (),
                **values,
                "identity": Identity(**identity) if identity else None,
            }
        )


@dataclass(frozen=True)
class LogSpec:
    """The column roles of a log of single-row writes.

    A key's writes are ordered by ``time``, then ``id``. Rows that share an ``id`` are duplicates
    and count once. A write whose ``op`` is ``'delete'`` deletes its key; any other write is a
    full-row upsert of ``values``. Only the value columns are nullable.

    Attributes:
        keys: The primary key of the target table.
        values: The columns tracked for changes.
        time: The event time, when the application made the write.
        id: Identifies the write and breaks ties in ``time``.
        op: ``'insert'``, ``'update'`` or ``'delete'``.
        arrival: The ingestion time, when the log received the write. Only streaming jobs read it.
        collations: The collation used to compare each value; see ``functions.compare``.
    """

    keys: Sequence[str]
    values: Sequence[str]
    time: str = "written_at"
    id: str = "write_id"
    op: str = "op"
    arrival: str = "arrived_at"
    collations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _normalize_names(self, "keys", "values")
        if not self.keys:
            raise MissingKeyError("a write log needs the key of its table")

    @property
    def order(self) -> tuple[str, str]:
        """The columns that order the writes for each key."""
        return self.time, self.id


def _exclude_columns(columns: Iterable[str], *excluded: str) -> list[str]:
    return [name for name in columns if name not in excluded]


def _normalize_names(spec: object, *attributes: str) -> None:
    """Convert the given attributes to tuples of names, treating a string as a single name."""
    for attribute in attributes:
        names = getattr(spec, attribute)
        object.__setattr__(
            spec, attribute, (names,) if isinstance(names, str) else tuple(names)
        )
