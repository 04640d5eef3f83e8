"""Tests for column roles in table and log specs."""

import json

import pytest

from quietmerge import BATCH_TIME, Identity, LogSpec, TableSpec
from quietmerge.errors import MissingKeyError, SpecError

NOTE_COLUMNS = [
    "note_id",
    "object_id",
    "column_id",
    "parent_note_id",
    "note",
    "created",
]


def test_audit_column_is_compared_and_inserted_but_never_updated():
    spec = TableSpec(["note_id"], identity=Identity("note_id"))

    assert spec.compared(NOTE_COLUMNS) == NOTE_COLUMNS[1:]
    assert spec.assigned(NOTE_COLUMNS) == NOTE_COLUMNS[1:-1]
    assert spec.inserted(NOTE_COLUMNS) == NOTE_COLUMNS[1:]


def test_generated_columns_are_not_compared_updated_or_inserted():
    spec = TableSpec(
        ["k"], identity=Identity("seq"), computed={"c": "v * 2"}, stamped=["at"]
    )
    columns = ["k", "seq", "v", "c", "at"]

    assert spec.compared(columns) == spec.assigned(columns) == ["v"]
    assert spec.inserted(columns) == ["k", "v"]


def test_ignored_column_is_updated_but_not_compared():
    spec = TableSpec(["k"], ignore=["noise"])

    assert spec.compared(["k", "v", "noise"]) == ["v"]
    assert spec.assigned(["k", "v", "noise"]) == ["v", "noise"]


def test_string_key_is_treated_as_single_column_name():
    assert TableSpec("id").keys == ("id",)


def test_spec_round_trips_through_json():
    spec = TableSpec(
        ["a", "b"], Identity("n", 10, -2), defaults={"created": BATCH_TIME}
    )

    assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_rejects_table_or_log_spec_without_key():
    with pytest.raises(MissingKeyError, match="heap"):
        TableSpec([]).check(["v"], "heap")
    with pytest.raises(MissingKeyError):
        LogSpec([], ["v"])


@pytest.mark.parametrize("roles", [{"ignore": ["typo"]}, {"computed": {"k": "1"}}])
def test_rejects_invalid_column_roles(roles):
    with pytest.raises(SpecError):
        TableSpec(["k"], **roles).check(["k", "v"], "t")
