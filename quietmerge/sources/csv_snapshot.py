"""Lossless CSV snapshots of the library's tables.

Spark's default CSV options convert empty strings to null, trim whitespace and drop microseconds,
each of which would cause a spurious update on reload. Here null is ``\\N`` and nothing is trimmed.
Line breaks and backslashes in strings are percent-encoded, so no value can collide with the null
marker and every record is a single line, which keeps large files splittable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quietmerge.functions.names import column
from quietmerge.sources.csv_records import NULL_MARKER

# Characters to percent-encode in strings. "%" must come first to avoid double encoding.
_ESCAPES = [(char, f"%{ord(char):02X}") for char in "%\\\r\n\0"]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files to a new folder."""
    _replace_in_string_columns(rows, _ESCAPES).write.options(**_CSV_OPTIONS).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_snapshot``, failing on a malformed record or header mismatch."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return _replace_in_string_columns(
        reader.csv(path), [(encoded, char) for char, encoded in reversed(_ESCAPES)]
    )


def _replace_in_string_columns(
    rows: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        name: column(name) for name, data_type in rows.dtypes if data_type == "string"
    }
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return rows.withColumns(string_cols)
