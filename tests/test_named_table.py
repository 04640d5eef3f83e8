"""Tests for change-only writes to a Spark catalog table and their visibility to other readers."""

import uuid

import pytest

from quietmerge import TableSpec
from quietmerge.errors import MissingKeyError, MissingTableError, SpecError
from quietmerge.plans.sync import sync_named_table
from quietmerge.sources.files import StagingFolder
from quietmerge.sources.named_table import CatalogTable
from tests.support import (
    SimulatedCrash,
    assert_rows,
    crashing,
    get_file_mtimes,
    make_df,
)

ROW_SCHEMA = "k int, n int, grp string"
SPEC = TableSpec(["k"])
TARGET_ROWS = [
    (1, 1, "kept"),
    (2, 2, "a/b'%"),
    (3, 3, "a/b'%"),
    (4, 4, "ends"),
    (5, 5, None),
]
SOURCE_ROWS = [
    (1, 1, "kept"),
    (2, 2, "a/b'%"),
    (3, 9, "a/b'%"),
    (4, 4, "new"),
    (6, 6, None),
]


def create(file_format: str = "parquet", **options) -> str:
    name = f"products_{uuid.uuid4().hex}"
    make_df(ROW_SCHEMA, *TARGET_ROWS).write.saveAsTable(
        name, file_format, partitionBy="grp", **options
    )
    return name


def mirror(name: str, rows=SOURCE_ROWS, spec=SPEC):
    return sync_named_table(
        name, spec, make_df(ROW_SCHEMA, *rows), position=None, delete_missing=True
    )


@pytest.mark.parametrize("is_managed", [True, False])
def test_rewrites_only_changed_partitions_and_preserves_existing_files(
    spark, folder, is_managed
):
    name = create() if is_managed else create("csv", path=f"{folder}/my table", sep="|")
    location = CatalogTable.open(spark, name, SPEC).location.removeprefix("file:")
    mtimes_before = get_file_mtimes(location)
    files_before = set(spark.table(name).inputFiles())

    changes_df = mirror(name)

    assert_rows(spark.table(name), *SOURCE_ROWS)
    assert_rows(
        changes_df.groupBy("op").count(), ("insert", 1), ("update", 2), ("delete", 1)
    )
    assert files_before & set(spark.table(name).inputFiles()) == {
        file for file in files_before if "=kept" in file
    }
    partitions = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert (
        "grp=new" in partitions
        and "grp=ends" not in partitions
        and len(partitions) == 4
    )
    mtimes_after = get_file_mtimes(location)
    assert mtimes_before and mtimes_before.items() < mtimes_after.items()
    assert mirror(name).isEmpty() and get_file_mtimes(location) == mtimes_after


@pytest.mark.parametrize(
    ("dies_in", "rows"),
    [
        ((StagingFolder, "publish_as"), TARGET_ROWS),
        ((CatalogTable, "_repoint", 3), SOURCE_ROWS),
    ],
)
def test_interrupted_write_is_atomic_after_reopening_table(spark, dies_in, rows):
    name = create()
    with crashing(*dies_in), pytest.raises(SimulatedCrash):
        mirror(name)

    reopened = CatalogTable.open(spark, name, SPEC)

    assert_rows(reopened.keyed.rows, *rows)
    assert_rows(spark.table(name), *rows)


def test_rejects_invalid_targets_and_empty_partition_values(spark):
    name = create()
    make_df(ROW_SCHEMA, *TARGET_ROWS).write.saveAsTable(f"{name}_flat")

    with pytest.raises(MissingTableError):
        mirror("nowhere")
    with pytest.raises(MissingKeyError):
        mirror(name, spec=None)
    with pytest.raises(SpecError, match="not a partitioned"):
        mirror(f"{name}_flat")
    with pytest.raises(SpecError, match="from null"):
        mirror(name, [(1, 1, "")])
    assert_rows(spark.table(name), *TARGET_ROWS)
