"""Test helpers for building small tables and inspecting results, files and query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quietmerge import KeyedTable, StoredTable, TableSpec

T0, T1, T2, T3, T4 = (datetime(2024, 3, 1, 4 * step) for step in range(5))


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing any cleanup in ``except Exception`` handlers."""


def make_df(schema: str | StructType, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return SparkSession.active().createDataFrame([], schema).limit(0)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def table(schema: str, *rows: Sequence, **spec_options) -> KeyedTable:
    """Create a table keyed on its first column, unless ``spec_options`` overrides ``keys``."""
    df = make_df(schema, *rows)
    return KeyedTable(df, TableSpec(**{"keys": df.columns[:1], **spec_options}))


def assert_rows(actual: DataFrame, *expected: Sequence) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert _count_rows(actual.collect()) == _count_rows(expected)


def list_data_files(stored_table: StoredTable) -> dict[str, set[str]]:
    """Return the Parquet files in each partition of a table version."""
    return {
        name: set(stored_table.rows([name]).inputFiles())
        for name in stored_table.manifest.partitions
    }


def get_file_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time of every file under ``path``."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for file in folder.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


@contextmanager
def crashing(
    owner: type,
    method: str,
    on_call: int = 1,
    error: type[BaseException] = SimulatedCrash,
) -> Iterator[None]:
    """Patch a method so that call number ``on_call`` raises ``error`` instead of running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def patched(*args, **kwargs):
        if next(call_counter) == on_call:
            raise error
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, patched)
        yield


def _count_rows(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(_to_hashable, rows))


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
