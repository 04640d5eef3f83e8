"""Tests for strict CSV parsing and lossless export. Malformed records are deliberately synthetic."""

import re
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from quietmerge import Layout, StoredTable, TableSpec
from quietmerge.errors import MismatchError, MissingTableError
from quietmerge.operators.change_feed import require_equal
from quietmerge.plans.backlog import get_delivery_statuses
from quietmerge.plans.csv_sync import (
    load_records,
    publish_snapshot,
    split_csv_files,
    sync_csv_folder,
)
from quietmerge.session import default_setting
from quietmerge.sources.csv_records import join_lines, parse_records
from quietmerge.sources.files import Folder
from quietmerge.sources.inbox import write_delivery_file, read_csv_lines
from quietmerge.sources.outputs import OutputFolder
from quietmerge.streaming.deliveries import watch_csv_folder
from tests.support import (
    T1,
    T2,
    assert_rows,
    list_data_files,
    get_file_mtimes,
    make_df,
    table,
)

KV_SCHEMA = "k int, v string"


def write_inbox_file(inbox: str, name: str, text: str) -> None:
    file = Path(inbox, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())


def test_parse_records_returns_values_or_first_error():
    schema = StructType.fromDDL(
        "k int, v string, price decimal(4,2), day date, ok boolean"
    )
    valid = {
        "1, a\\ ,-1.5,2024-02-29,true": (
            1,
            " a\\ ",
            Decimal("-1.50"),
            date(2024, 2, 29),
            True,
        ),
        '"2","say ""hi"",\r\nbye",,,': (2, 'say "hi",\r\nbye', None, None, None),
        '3,"",\\N,"\\N",': (3, "", None, None, None),
        "004,NULL,,,": (4, "NULL", None, None, None),
        '5,"' + 'x""' * 20_000 + '",,,': (5, 'x"' * 20_000, None, None, None),
    }
    invalid = {
        "1,a,,": "shape",
        "1,a,,,,": "shape",
        '1,5" pipe,,,': "shape",
        '1,"a" ,,,': "shape",
        "k,v,price,day,ok": "k",
        ",a,bad,,": "k",
        "2147483648,a,,,": "k",
        "1,a,100,,": "price",
        "1,a,1.234,bad,": "price",
        "1,a,,2023-02-29,": "day",
        "1,a,,,yes": "ok",
    }

    parsed_df = parse_records(
        make_df("csv_text string", *zip(valid | invalid)), schema, ["k"]
    )

    assert_rows(
        parsed_df,
        *((text, None, *values) for text, values in valid.items()),
        *((text, error, *[None] * 5) for text, error in invalid.items()),
    )


def reference_records(lines: list[str]) -> Iterator[tuple]:
    """Parse three-field records sequentially, trying every possible line count for each."""
    record_pattern = re.compile(",".join([r'("([^"]|"")*+"|[^,"\n]*)'] * 3) + "\r?")
    start = 0
    while start < len(lines):
        candidates = accumulate(lines[start:], lambda acc, line: f"{acc}\n{line}")
        text = next(filter(record_pattern.fullmatch, candidates), None)
        line_count = text.count("\n") + 1 if text else 1
        yield start + 1, line_count, text is not None, text or lines[start]
        start += line_count


def read_records_with_split_size(spark, folder: str, split_bytes: int):
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        lines_df = read_csv_lines(spark, folder)
        assert lines_df.select("split_start").distinct().count() > 5
        return join_lines(lines_df, 3).select(
            "line_no", "line_count", "well_formed", "csv_text"
        )


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_reassembles_records_across_split_boundaries(spark, folder, line_end):
    records = [
        "1,plain,",
        '2,"three\n\nlines",',
        '3,"ends in a break\n",x',
        '4,,"\nstarts with one"',
        '"\n","\n","\n"',
        '5,5" stray quote,',
        '6,,"never closed',
        "7,unharmed,",
        '8,,"inner ""\n"" quotes\r\n"',
    ] * 8
    write_inbox_file(
        folder,
        "20240301T040000.csv",
        "".join(f"{text}{line_end}\n" for text in records),
    )

    actual = sorted(read_records_with_split_size(spark, folder, 97).collect())

    assert [row.csv_text for row in actual] == [text + line_end for text in records]


def test_malformed_input_matches_sequential_reference_parser(
    spark, folder, split_hot_keys
):
    rng = Random(8)
    lines = [
        "".join(rng.choices('",a\r', [5, 5, 1, 1], k=rng.randrange(4)))
        for _ in range(900)
    ]
    lines += ['",,"'] * 5 + ['",a,"', '"', '","'] * 5 + [',,"', *['",",","'] * 3]
    write_inbox_file(
        folder, "20240301T040000.csv", "".join(f"{line}\n" for line in lines)
    )
    expected = list(reference_records(lines))

    assert sum(line_count > 1 for _, line_count, _, _ in expected) > 10
    assert_rows(read_records_with_split_size(spark, folder, 301), *expected)


def test_multiline_records_have_no_line_limit(spark, folder):
    newlines = "\n" * 1_000_005
    write_inbox_file(
        folder, "20240301T040000.csv", f'1,"{newlines}2,inside,x\n",x\n3,after,x\n'
    )

    records_df = read_records_with_split_size(spark, folder, 150_000).drop("csv_text")

    assert_rows(records_df, (1, 1_000_007, True), (1_000_008, 1, True))


@pytest.mark.parametrize("split_bytes", ["29", "128m"])
def test_preserves_valid_records_between_unbalanced_quotes(spark, folder, split_bytes):
    df = make_df(
        "k int, v string, w string", *((key, "old", "x") for key in range(1, 7))
    )
    path = StoredTable.create(f"{folder}/table", df, TableSpec(["k"])).path
    lines = [
        '1,"unclosed,x',
        '2,"new","x"',
        "3,new,x",
        '4,"new",x',
        '5,pipe 12",x',
        "6,new,x",
    ]
    write_inbox_file(f"{folder}/inbox", "20240301T040000.csv", "\n".join(lines))

    with default_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        (report,) = sync_csv_folder(spark, f"{folder}/inbox", path, delete_missing=True)

    assert_rows(report.table.rows(), *((key, "new", "x") for key in (2, 3, 4, 6)))


def test_quarantines_malformed_lines(spark, folder):
    write_inbox_file(f"{folder}/inbox", "20240301T040000.csv", '1,"a\nb"\n\n2,"c\n')

    split_csv_files(spark, f"{folder}/inbox", 2, f"{folder}/out")

    quarantined_df = spark.read.parquet(f"{folder}/out/status=quarantined")
    assert_rows(quarantined_df.select("line_no", "csv_text"), (3, ""), (4, '2,"c'))


@pytest.mark.parametrize("as_stream", [False, True])
def test_late_arriving_file_is_recorded_and_quarantined_once(spark, folder, as_stream):
    inbox, path, quarantine = (
        f"{folder}/{name}" for name in ("inbox", "table", "quarantine")
    )
    StoredTable.create(path, make_df(KV_SCHEMA), TableSpec(["k"]))

    for name, text in [
        ("20240301T080000.csv", "1,a"),
        ("20240301T040000.csv", "2,late"),
    ]:
        write_inbox_file(inbox, name, text)
        if as_stream:
            query = watch_csv_folder(
                spark, inbox, path, f"{folder}/state", quarantine=quarantine
            )
            query.awaitTermination()
        else:
            (report,) = sync_csv_folder(spark, inbox, path, quarantine=quarantine)

    assert as_stream or (report.time, report.status) == (T1, "superseded")
    assert sync_csv_folder(spark, inbox, path, quarantine=quarantine) == []
    assert get_delivery_statuses(StoredTable.open(spark, path)) == {
        T2: "applied",
        T1: "superseded",
    }
    assert_rows(StoredTable.open(spark, path).rows(), (1, "a"))
    quarantined_df = (
        OutputFolder(spark, quarantine).read().select("csv_text", "problem")
    )
    assert_rows(quarantined_df, ("2,late", "late_delivery"))


def test_filename_without_delivery_timestamp_raises(spark, folder):
    write_inbox_file(folder, "notes.txt", "1,a\n")

    with pytest.raises(Exception, match="no delivery time"):
        read_csv_lines(spark, folder).collect()


def test_folder_sync_is_incremental_and_idempotent(spark, folder):
    inbox, path, quarantine = (
        f"{folder}/{name}" for name in ("inbox", "table", "quarantine")
    )
    df = make_df(KV_SCHEMA, (1, "a"), (2, "b"))
    layout = Layout.by_value("k")
    target = StoredTable.create(path, df, TableSpec(["k"]), layout)
    write_inbox_file(inbox, "20240301T040000/part-9.csv", "k,v\n1,superseded\n")
    write_inbox_file(inbox, "20240301T040000/part-10.csv", '1,"x\ny"\n2,b')
    write_inbox_file(inbox, "catalog-20240301T080000.csv", '1,"x\ny"\n')
    write_inbox_file(inbox, "20240301T120000.csv", "k,v\n")

    update_report, noop_report = sync_csv_folder(
        spark, inbox, path, quarantine=quarantine
    )

    assert_rows(noop_report.table.rows(), (1, "x\ny"), (2, "b"))
    assert list_data_files(update_report.table)["2"] == list_data_files(target)["2"]
    assert list_data_files(noop_report.table) == list_data_files(update_report.table)
    quarantined_df = (
        OutputFolder(spark, quarantine).read().select("csv_text", "problem")
    )
    assert_rows(
        quarantined_df, ("k,v", "k"), ("k,v", "k"), ("1,superseded", "superseded")
    )

    mtimes_before = get_file_mtimes(folder)
    assert sync_csv_folder(spark, inbox, path, quarantine=quarantine) == []
    assert get_file_mtimes(folder) == mtimes_before


def test_sync_raises_on_missing_target_table(spark, folder):
    with pytest.raises(MissingTableError):
        sync_csv_folder(spark, folder, f"{folder}/nowhere")


def test_load_separates_staged_and_quarantined_records(spark, folder):
    records_df = make_df("csv_text string", ["1,a"], ["oops"])

    load_records(records_df, StructType.fromDDL(KV_SCHEMA), ["k"], f"{folder}/load")

    assert_rows(
        spark.read.parquet(f"{folder}/load/status=staged"), (None, None, 1, "a")
    )
    quarantined_df = spark.read.parquet(f"{folder}/load/status=quarantined")
    assert_rows(quarantined_df, ("oops", "shape", None, None))


def test_published_snapshot_round_trips_losslessly(folder):
    texts = [
        None,
        "",
        " a ",
        "\\N",
        "%0A",
        "%25",
        '"',
        '""',
        ",",
        "a\r\nb\r",
        "\0",
        "#",
        "\t",
    ]
    texts += [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\x1a\x85\N{LINE SEPARATOR}",
        "\\",
        "é" * 50_000,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(n, text, text, Decimal("0.10"), timestamp) for n, text in enumerate(texts)]
    rows += [
        (-1, None, None, None, None),
        (-2, "a", "b", Decimal("-9.99"), datetime(1, 1, 1)),
    ]
    target = table(
        "k int, a string, b string, price decimal(4,2), at timestamp_ntz", *rows
    )

    assert_rows(publish_snapshot(target, f"{folder}/export"), *rows)


def test_require_equal_raises_on_mismatch():
    with pytest.raises(MismatchError):
        require_equal(
            table(KV_SCHEMA, (1, "")), make_df(KV_SCHEMA, (1, None)), "the copy"
        )


def test_write_delivery_file_concatenates_sorted_part_files(spark, folder, monkeypatch):
    texts = [["", f'{number},"é\r', f"{number},x"][number % 3] for number in range(300)]
    lines_df = make_df(
        "line_no long, line_text string", *Random(1).sample([*enumerate(texts)], 300)
    )
    concatenate, part_files = Folder.concatenate, []

    def spy_concatenate(self, name, source, parts):
        part_files.extend(parts)
        concatenate(self, name, source, parts)

    monkeypatch.setattr(Folder, "concatenate", spy_concatenate)
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_delivery_file(lines_df, folder, T1)

    assert len(part_files) > 1
    with pytest.raises(FileExistsError):
        write_delivery_file(lines_df.limit(0), folder, T1)
    (file,) = (path for path in Path(folder).rglob("*") if path.is_file())
    assert file.read_bytes() == "".join(f"{text}\n" for text in texts).encode()
