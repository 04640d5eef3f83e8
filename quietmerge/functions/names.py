"""Helpers for referencing columns whose names may contain dots, spaces or backticks."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name. A ``Column`` is returned unchanged."""
    return F.expr(quoted(name)) if isinstance(name, str) else name


def columns(names: Iterable[str | Column]) -> list[Column]:
    """Apply ``column`` to each of ``names``."""
    return [column(name) for name in names]


def to_column(expr: str | Column) -> Column:
    """Parse a SQL expression string. A ``Column`` is returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def pack_struct(names: Iterable[str | Column]) -> Column:
    """Pack the given columns into a struct."""
    names = list(names)
    if all(isinstance(name, str) for name in names):
        return F.expr(f"struct({', '.join(map(quoted, names))})")
    return F.struct(*columns(names))


def named_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct whose field names, unlike aliases, are preserved when used with a generator."""
    args = (arg for name, value in fields.items() for arg in (F.lit(name), value))
    return F.named_struct(*args)


def unpack_struct(
    struct: str | Column, names: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Extract the named struct fields as columns, with an optional name prefix."""
    struct_col = column(struct)
    return [struct_col[name].alias(prefix + name) for name in names]


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expr.alias(name) for name, expr in exprs.items()]


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse the columns of a composite key to speed up sorting.

    Keys usually run from low to high cardinality, and Spark sorts fastest when the first sort
    column distinguishes the rows.
    """
    return list(reversed(keys))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_null(names: Iterable[str | Column]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(col.isNull() for col in columns(names))


def is_true(condition: Column) -> Column:
    """Treat a null ``condition`` as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: list[Column]
) -> Column:
    """Reduce as a balanced tree; chaining thousands of columns overflows the planner's stack."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )
