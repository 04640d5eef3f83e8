"""Exceptions that abort a job. All are raised before anything is committed."""

from __future__ import annotations

from pyspark.sql import DataFrame


class QuietMergeError(Exception):
    """Base class for all quietmerge exceptions."""


class MissingTableError(QuietMergeError):
    """The target table does not exist."""


class SpecError(QuietMergeError, ValueError):
    """The declared column roles are incompatible with the table or statement."""


class MissingKeyError(SpecError):
    """The target table declares no primary key."""


class ConstraintError(QuietMergeError):
    """Rows violate a table constraint. ``violations`` contains all offending rows."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


class KeyViolationError(ConstraintError):
    """A key is null, is duplicated or already exists."""


class NullViolationError(ConstraintError):
    """A required column contains a null."""


class MismatchError(ConstraintError):
    """A copy of the data does not match its source."""


class ConcurrentWriteError(QuietMergeError):
    """Another writer committed the table's next version first."""


class LimitError(QuietMergeError):
    """A bounded collection, such as a table's partition list, exceeds its size limit."""
