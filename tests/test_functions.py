"""Tests for change detection and the string and timestamp expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from quietmerge.errors import SpecError
from quietmerge.functions import compare
from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.text import to_display_string, parse_decimal, upper_case
from quietmerge.functions.times import (
    timestamp_ntz_literal,
    seconds_between,
    window_start,
)
from tests.support import assert_rows, make_df


def differs(spark, old: str, new: str, collation=None, null_safe=True) -> bool:
    df = spark.sql(f"SELECT struct({old} AS v) AS old, struct({new} AS v) AS new")
    detector = ChangeDetector(
        df.schema["old"].dataType.fields, {"v": collation}, null_safe
    )
    return df.select(detector.differs()).first()[0]


@pytest.mark.parametrize(
    "old, new, expected",
    [
        ("'a'", "'a'", False),
        ("string(NULL)", "string(NULL)", False),
        ("''", "string(NULL)", True),
        ("'a'", "'A'", True),
        ("'a'", "'a '", True),
        ("double('NaN')", "double('NaN')", False),
        ("0.0D", "-0.0D", False),
        ("0.1D + 0.2D", "0.3D", True),
        ("array(1, 2)", "array(2, 1)", True),
        ("array(1, NULL)", "array(1, NULL)", False),
        ("struct(int(NULL) AS x)", "CAST(NULL AS struct<x: int>)", True),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", False),
        ("map('a', 1)", "map('a', int(NULL))", True),
        (
            "array(struct(map(1, map(1, 1, 2, 2))))",
            "array(struct(map(1, map(2, 2, 1, 1))))",
            False,
        ),
    ],
)
def test_exact_comparison(spark, old, new, expected):
    assert differs(spark, old, new) is expected


@pytest.mark.parametrize(
    "collation, old, same, other",
    [
        (compare.IGNORE_CASE, "'Été'", "'éTÉ'", "'Ete'"),
        (compare.IGNORE_TRAILING_SPACES, "'a'", "'a  '", "'a\t'"),
        (compare.IGNORE_CASE_AND_TRAILING_SPACES, "'a'", "'A '", "' a'"),
        (compare.IGNORE_ORDER, "array(1, 1, 2)", "array(2, 1, 1)", "array(1, 2, 2)"),
        ("UNICODE_CI_AI", "'Été'", "'ete'", "'eta'"),
    ],
)
def test_collations(spark, collation, old, same, other):
    assert not differs(spark, old, same, collation)
    assert differs(spark, old, other, collation)


def test_non_null_safe_comparison_ignores_change_to_null(spark):
    assert differs(spark, "'a'", "string(NULL)", null_safe=False) is False
    assert differs(spark, "'a'", "'b'", null_safe=False) is True


def test_rejects_unsupported_types_and_incompatible_collations(spark):
    with pytest.raises(SpecError, match="variant"):
        differs(spark, "parse_json('1')", "parse_json('1')")
    with pytest.raises(SpecError, match="collation"):
        differs(spark, "1", "1", compare.IGNORE_CASE)


def test_change_detector_handles_wide_schema(spark):
    columns = [f"c{index}" for index in range(1500)]
    fields_sql = ", ".join(f"0 AS {name}" for name in columns)
    df = spark.sql(
        f"SELECT struct({fields_sql}, 0 AS z) AS old, struct({fields_sql}, 1 AS z) AS new"
    )
    detector = ChangeDetector(df.schema["old"].dataType.fields)

    assert df.select(detector.differs()).first()[0]


def test_changed_columns_preserves_special_characters_in_names():
    row_schema = StructType.fromDDL(r"`it's` int, same int, `a\n.``b``` int")
    df = make_df(
        StructType().add("old", row_schema).add("new", row_schema),
        [(1, 1, None), (2, 1, 1)],
    )

    assert_rows(
        df.select(ChangeDetector(row_schema.fields).changed_columns()),
        [["it's", "a\\n.`b`"]],
    )


def test_parse_decimal():
    expected = {
        " 12.5000 ": Decimal("12.50"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "999999999.995": Decimal("1000000000.00"),
        **dict.fromkeys(
            ["", "12,50", "1e3", "1.", ".5", "+1", "1\n", "1234567890", None]
        ),
    }
    df = make_df("text string", *([text] for text in expected))

    amount = parse_decimal(F.col("text"), DecimalType(12, 2))
    assert_rows(df.select("text", amount), *expected.items())


def test_upper_case_uses_full_unicode_mapping():
    assert_rows(
        make_df("s string", ["straße iñ"]).select(upper_case(F.col("s"))),
        ["STRASSE IÑ"],
    )


def test_timestamps_in_session_time_zone_dst_gap(spark):
    gap_timestamp = timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 0, 900_000))

    assert_rows(
        spark.range(1).select(
            to_display_string(gap_timestamp, TimestampNTZType()),
            window_start(gap_timestamp, 2),
            seconds_between(
                timestamp_ntz_literal(datetime(2024, 3, 10)), gap_timestamp
            ),
        ),
        ("2024-03-10 02:30:00.900000", datetime(2024, 3, 10, 2), 9000),
    )
