"""Change detection between incoming and stored rows.

Rows are compared by value, so hash collisions cannot hide a change. Null equals only null at every
nesting level, NaN equals NaN and 0.0 equals -0.0. Map entry order is ignored. Strings are compared
byte for byte unless their column is given a collation: either one of the constants below or a Spark
collation name such as ``UNICODE_CI_AI``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from quietmerge.errors import SpecError
from quietmerge.functions.names import quoted, sql_string_literal

IGNORE_CASE = "ignore_case"
IGNORE_TRAILING_SPACES = "ignore_trailing_spaces"
IGNORE_CASE_AND_TRAILING_SPACES = "ignore_case_and_trailing_spaces"
IGNORE_ORDER = "ignore_order"

# SQL templates that normalize values before comparison, keyed by collation.
_NORMALIZATION_TEMPLATES = {
    IGNORE_CASE: "string(lower({} COLLATE UNICODE))",
    IGNORE_TRAILING_SPACES: "rtrim({})",
    IGNORE_CASE_AND_TRAILING_SPACES: "string(lower(rtrim({}) COLLATE UNICODE))",
    IGNORE_ORDER: "sort_array({})",
}


@dataclass(frozen=True)
class ChangeDetector:
    """Compares two rows on the given fields. ``old`` and ``new`` name their struct columns.

    Predicates are built as SQL strings, which is much faster than composing ``Column`` objects
    when there are hundreds of columns.

    With ``null_safe=False`` it behaves like a plain ``<>`` filter and misses changes to and from
    null.
    """

    fields: Sequence[StructField]
    collations: Mapping[str, str] = field(default_factory=dict)
    null_safe: bool = True

    @classmethod
    def over(
        cls,
        schema: StructType,
        names: Sequence[str],
        collations: Mapping[str, str] | None = None,
        null_safe: bool = True,
    ) -> ChangeDetector:
        """Create a detector for the named columns of ``schema``."""
        return cls([schema[name] for name in names], collations or {}, null_safe)

    def cells(self, old: str = "old", new: str = "new") -> dict[str, Column]:
        """Return a non-null change flag for each field."""
        return {
            name: F.expr(predicate) for name, predicate in self._tests(old, new).items()
        }

    def differs(self, old: str = "old", new: str = "new") -> Column:
        """Return whether any field differs."""
        return F.expr(" OR ".join(self._tests(old, new).values()) or "false")

    def state_differs(self, old: str = "old", new: str = "new") -> Column:
        """Like ``differs``, but distinguish a missing row (null struct) from an all-null row."""
        return F.expr(f"isnull({old}) != isnull({new})") | self.differs(old, new)

    def changed_columns(self, old: str = "old", new: str = "new") -> Column:
        """Return an array of the changed field names, in ``fields`` order."""
        predicates = self._tests(old, new).items()
        names_sql = ", ".join(
            f"if({predicate}, {sql_string_literal(name)}, NULL)"
            for name, predicate in predicates
        )
        return F.array_compact(F.expr(f"array({names_sql})").cast("array<string>"))

    def _tests(self, old: str, new: str) -> dict[str, str]:
        template = "NOT ({} <=> {})" if self.null_safe else "({} != {}) IS TRUE"
        return {
            struct_field.name: template.format(
                self._compared_form(old, struct_field),
                self._compared_form(new, struct_field),
            )
            for struct_field in self.fields
        }

    def _compared_form(self, struct_name: str, struct_field: StructField) -> str:
        if _contains_type(struct_field.dataType, VariantType):
            raise SpecError(
                f"variant column {struct_field.name!r} cannot be compared; ignore it"
            )
        expr = _maps_to_sorted_entries(
            f"{struct_name}.{quoted(struct_field.name)}", struct_field.dataType
        )
        collation = self.collations.get(struct_field.name)
        if collation is None:
            return expr
        expected_type = ArrayType if collation == IGNORE_ORDER else StringType
        if not isinstance(struct_field.dataType, expected_type):
            raise SpecError(
                f"collation {collation!r} does not fit column {struct_field.name!r}"
            )
        if collation in _NORMALIZATION_TEMPLATES:
            return _NORMALIZATION_TEMPLATES[collation].format(expr)
        return f"collate({expr}, {sql_string_literal(collation)})"


def _maps_to_sorted_entries(expr: str, data_type: DataType) -> str:
    """Build SQL that converts maps in ``expr`` to sorted entry arrays, which Spark can compare."""
    if not _contains_type(data_type, MapType):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_maps_to_sorted_entries('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = (
            _maps_to_sorted_entries(
                f"{expr}.{quoted(struct_field.name)}", struct_field.dataType
            )
            for struct_field in data_type
        )
        return f"if({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    entry_type = (
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
    return f"sort_array({_maps_to_sorted_entries(f'map_entries({expr})', ArrayType(entry_type))})"


def _contains_type(data_type: DataType, target_type: type[DataType]) -> bool:
    """Return whether ``data_type`` contains ``target_type`` at any nesting level."""
    if isinstance(data_type, target_type):
        return True
    if isinstance(data_type, ArrayType):
        return _contains_type(data_type.elementType, target_type)
    if isinstance(data_type, MapType):
        return _contains_type(data_type.keyType, target_type) or _contains_type(
            data_type.valueType, target_type
        )
    if isinstance(data_type, StructType):
        return any(
            _contains_type(struct_field.dataType, target_type)
            for struct_field in data_type
        )
    return False
