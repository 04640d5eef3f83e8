"""End-to-end CLI tests: create a table from Parquet, then sync, update and roll it back."""

import json
from pathlib import Path

import pytest

from quietmerge import StoredTable
from quietmerge.cli import main
from tests.support import assert_rows, make_df

ROW_SCHEMA = "id int, state string"


@pytest.fixture
def run(capsys):
    def run_command(*args: str) -> list[dict]:
        assert main(args) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def path(folder, run) -> str:
    make_df(ROW_SCHEMA, (1, "wa"), (2, "OR")).write.parquet(f"{folder}/rows")
    Path(folder, "spec.json").write_text('{"keys": ["id"]}')
    options = "--spec", f"{folder}/spec.json", "--layout", "hash:id:4"
    run("create", f"{folder}/t", f"{folder}/rows", *options)
    return f"{folder}/t"


def test_update_delete_and_rollback(spark, run, path):
    (update_report,) = run("update", path, "--set", "state=upper(state)")
    run("delete", path, "--where", "id = 2")
    run("roll-back", path, "1")

    assert update_report == {
        "version": 1,
        "insert": 0,
        "update": 1,
        "delete": 0,
        "skip": 1,
    }
    assert [version["rows"] for version in run("versions", path)] == [2, 2, 1, 2]
    assert run("unused", path, "3")
    assert_rows(StoredTable.open(spark, path).rows(), (1, "WA"), (2, "OR"))


def test_sync_and_export(spark, folder, run, path):
    Path(folder, "inbox").mkdir()
    Path(folder, "inbox", "20240301T040000.csv").write_text("1,NY\n3,TX\n")

    (report,) = run("sync-csv", path, f"{folder}/inbox", "--mode", "mirror")
    run("sync", path, f"{folder}/rows", "--mode", "update")

    assert (report["status"], report["delete"]) == ("applied", 1)
    assert_rows(StoredTable.open(spark, path).rows(), (1, "wa"), (3, "TX"))
    assert run("export-csv", path, f"{folder}/export") == [{"version": 2, "rows": 2}]


def test_missing_table_exits_nonzero_with_table_name_in_error(folder, capsys):
    assert main(["delete", f"{folder}/nowhere", "--where", "true"]) == 1
    assert main(["preflight", f"{folder}/nowhere"]) == 1
    assert capsys.readouterr().err.count("nowhere") == 2


def test_runs_query_by_name(spark, folder, run, data_dir):
    run(
        "query",
        "catalog_change_feed",
        str(data_dir / "sf0.001"),
        "--output",
        f"{folder}/feed",
    )

    assert not spark.read.parquet(f"{folder}/feed").isEmpty()
