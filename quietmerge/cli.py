"""Sync keyed tables with their sources, skipping no-op updates."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from quietmerge.errors import QuietMergeError
from quietmerge.operators.statements import delete_where
from quietmerge.plans.backlog import LEDGER, DeleteGuard, get_delivery_statuses
from quietmerge.plans.csv_sync import publish_snapshot, sync_csv_folder
from quietmerge.plans.preflight import OK, TableDeclaration, preflight
from quietmerge.plans.replica import roll_back
from quietmerge.plans.statements import apply_statement, run_statement, update_table
from quietmerge.plans.sync import sync_delivery, sync_named_table
from quietmerge.queries import all_queries
from quietmerge.session import build_session
from quietmerge.sources.layout import Layout
from quietmerge.sources.retention import find_expired_folders
from quietmerge.sources.table import WriteResult, StoredTable
from quietmerge.sources.targets import load_keyed
from quietmerge.spec import TableSpec
from quietmerge.streaming.deliveries import watch_csv_folder

# How each sync mode handles keys that exist only in the source or only in the target.
SYNC_MODES = {
    "update": {"insert_missing": False},
    "upsert": {},
    "mirror": {"delete_missing": True},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its results as JSON lines. Return 1 on a ``QuietMergeError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quietmerge").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except QuietMergeError as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 1
    return 0


def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Create a keyed table from Parquet files or a Spark catalog table."""
    source_df = load_keyed(spark, args.source, args.spec).rows
    _print_write_result(
        WriteResult.of(
            StoredTable.create(args.table, source_df, args.spec, args.layout)
        )
    )


def _sync_parquet(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet delivery into the table."""
    source_df = spark.read.parquet(args.source)
    _print_write_result(
        sync_delivery(
            args.table, source_df, position=args.position, **_get_sync_options(args)
        )
    )


def _sync_catalog_table(spark: SparkSession, args: Namespace) -> None:
    """Merge one Parquet delivery into a partitioned Spark catalog table in place."""
    source_df = spark.read.parquet(args.source)
    options = _get_sync_options(args)
    changes_df = sync_named_table(
        args.name, args.spec, source_df, position=args.position, **options
    )
    _print_json(**dict(changes_df.groupBy("op").count().collect()))


def _sync_csv(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed CSV deliveries from the inbox folder, oldest first."""
    delete_guard = (
        DeleteGuard(args.set_aside, args.max_delete_percent) if args.set_aside else None
    )
    options = {"guard": delete_guard, **_get_sync_options(args)}
    if args.watch:
        options["interval"] = args.interval
        watch_csv_folder(
            spark, args.inbox, args.table, args.watch, **options
        ).awaitTermination()
        return
    for report in sync_csv_folder(spark, args.inbox, args.table, **options):
        version = report.table.version
        _print_json(
            delivery=report.time, status=report.status, version=version, **report.counts
        )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Set columns to SQL expressions, writing only the rows that change."""
    _print_write_result(update_table(spark, args.table, dict(args.set), args.where))


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows that match a SQL condition."""
    _print_write_result(
        run_statement(spark, args.table, partial(delete_where, condition=args.where))
    )


def _apply_statement(spark: SparkSession, args: Namespace) -> None:
    """Apply a statement from Parquet files of its before and after row images."""
    row_images = spark.read.parquet(args.inserted), spark.read.parquet(args.deleted)
    options = {"order_by": args.order_by, "quarantine": args.quarantine}
    _print_write_result(apply_statement(args.table, *row_images, **options))


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to an earlier version in a single new commit."""
    _print_write_result(roll_back(spark, args.table, args.version))


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the table as CSV and verify that it round-trips without data loss."""
    table = StoredTable.open(spark, args.table)
    publish_snapshot(table.keyed, args.folder)
    _print_json(version=table.version, rows=table.manifest.row_count)


def _list_versions(spark: SparkSession, args: Namespace) -> None:
    """List the table's versions with their written and skipped row counts."""
    for entry in StoredTable.open(spark, args.table).history():
        progress = {
            name: value for name, value in entry.progress.items() if name != LEDGER
        }
        _print_json(
            version=entry.version, rows=entry.row_count, **entry.counts, **progress
        )


def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """List the status of every delivery received for the table."""
    for delivery_time, status in sorted(
        get_delivery_statuses(StoredTable.open(spark, args.table)).items()
    ):
        _print_json(delivery=delivery_time, status=status)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders not referenced by the given version or any later one. Nothing is deleted."""
    for folder in find_expired_folders(
        StoredTable.open(spark, args.table), args.keep_from
    ):
        _print_json(folder=folder)


def _preflight(spark: SparkSession, args: Namespace) -> None:
    """Check that the table exists, declares a primary key and has no key violations."""
    (result,) = preflight(
        spark, [TableDeclaration(args.table, args.table, args.keys)]
    ).collect()
    _print_json(**result.asDict())
    if result.status != OK:
        raise QuietMergeError(f"{args.table} cannot be a target: {result.status}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a folder of retail tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quietmerge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, takes_table: bool = True) -> Callable:
        """Register a subcommand and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if takes_table:
            subparser.add_argument("table", help="the path of the table")
        return subparser.add_argument

    add_arg = add_command("create", _create_table)
    add_arg("source", help="a Parquet path, or a name in Spark's catalog")
    add_arg(
        "--spec",
        type=_load_spec,
        required=True,
        help="a JSON file with the fields of TableSpec",
    )
    add_arg(
        "--layout",
        type=_parse_layout,
        help="value:COLUMNS, day|month|year:COLUMN or hash:COLUMNS:N",
    )

    add_catalog_arg = add_command("sync-named", _sync_catalog_table, takes_table=False)
    add_catalog_arg("name", help="the table's name in the catalog")
    add_catalog_arg(
        "--spec",
        type=_load_spec,
        required=True,
        help="a JSON file with the fields of TableSpec",
    )
    for add_arg in (add_command("sync", _sync_parquet), add_catalog_arg):
        add_arg("source", help="the path of the delivery")
        add_arg(
            "--position",
            help="a unique column whose highest value wins among repeated keys",
        )
        _add_sync_arguments(add_arg)

    add_arg = add_command("sync-csv", _sync_csv)
    add_arg("inbox", help="a folder of files or folders named like 20240301T040000.csv")
    add_arg(
        "--set-aside", help="hold back deliveries that delete too much, in this folder"
    )
    add_arg("--max-delete-percent", type=float, default=DeleteGuard.max_percent)
    add_arg(
        "--watch",
        metavar="STATE",
        help="run as a stream that keeps its state in this folder",
    )
    add_arg(
        "--interval",
        help="with --watch, keep running and look this often, such as '5 minutes'",
    )
    _add_sync_arguments(add_arg)

    add_arg = add_command("update", _update)
    add_arg(
        "--set",
        type=_parse_assignment,
        action="append",
        required=True,
        metavar="COLUMN=SQL",
    )
    add_arg("--where", default="true", metavar="SQL")

    add_arg = add_command("apply", _apply_statement)
    add_arg("--inserted", required=True, help="the path of the new images")
    add_arg("--deleted", required=True, help="the path of the old images")
    add_arg(
        "--order-by",
        nargs="+",
        default=(),
        help="the columns that order the new images",
    )
    add_arg("--quarantine", help="a folder for inserts that lack a required value")

    add_command("delete", _delete)("--where", required=True, metavar="SQL")
    add_command("roll-back", _roll_back)("version", type=int)
    add_command("export-csv", _export_csv)(
        "folder", help="a folder that does not exist yet"
    )
    add_command("versions", _list_versions)
    add_command("deliveries", _deliveries)
    add_command("unused", _list_unused_folders)(
        "keep_from", type=int, help="the oldest version to keep readable"
    )
    add_command("preflight", _preflight)(
        "--keys", nargs="+", default=(), help="for plain Parquet"
    )

    add_arg = add_command("query", _run_query, takes_table=False)
    add_arg("name", choices=all_queries(), metavar="name", help="%(choices)s")
    add_arg("tables", help="the folder of the Parquet tables")
    add_arg(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )
    return parser


def _add_sync_arguments(add_arg: Callable) -> None:
    add_arg("--mode", choices=SYNC_MODES, default="upsert")
    add_arg("--columns", nargs="+", help="compare and assign only these columns")
    add_arg(
        "--plain-inequality",
        action="store_true",
        help="overlook changes to and from null",
    )
    add_arg("--quarantine", help="a folder for the rows that are invalid or superseded")


def _get_sync_options(args: Namespace) -> dict:
    compare_options = {"columns": args.columns, "null_safe": not args.plain_inequality}
    return {"quarantine": args.quarantine, **compare_options, **SYNC_MODES[args.mode]}


def _load_spec(path: str) -> TableSpec:
    try:
        return TableSpec.from_dict(json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as exc:
        raise ArgumentTypeError(str(exc)) from exc


def _parse_layout(text: str) -> Layout:
    kind, column_names, *buckets = text.split(":")
    return Layout(kind, column_names.split(","), *map(int, buckets))


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value


def _print_write_result(result: WriteResult) -> None:
    _print_json(version=result.table.version, **result.counts)


def _print_json(**values) -> None:
    print(json.dumps(values, default=str))
