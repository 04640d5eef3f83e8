"""Locale-independent string conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def upper_case(text: Column) -> Column:
    """Uppercase using Unicode's default case mapping. Plain ``upper`` depends on the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal like ``-123.456``, allowing space padding and any number of decimal places.

    Rounds half away from zero and reserves one integer digit of the type for the carry.
    Returns null for any other format, such as ``12,50`` or ``1e3``.
    """
    max_integer_digits = decimal_type.precision - decimal_type.scale - 1
    integer_pattern = rf"-?[0-9]{{1,{max_integer_digits}}}"
    is_valid = text.rlike(rf"\A *+{integer_pattern}(?:\.[0-9]++)? *+\z")
    truncated = F.regexp_extract(
        text, rf"{integer_pattern}(\.[0-9]{{1,{decimal_type.scale + 1}}})?", 0
    )
    return F.when(is_valid, truncated).cast(decimal_type)


def to_display_string(value: Column, data_type: DataType) -> Column:
    """Format a value for display, with six fractional digits for timestamps and hex for binary."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    text = value.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
        return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
    return text
