"""Check queries against their reference SQL, if any, on real, edge-case and empty tables."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import pytest

from quietmerge.queries import all_queries
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_rows, connect_duckdb, get_physical_plan

QUERIES = all_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}

# Spark equivalents of DuckDB types whose names differ. DuckDB widens integer sums to hugeint.
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def to_spark_type(duckdb_type: object) -> str:
    type_name = str(duckdb_type).lower()
    return DUCKDB_TO_SPARK_TYPES.get(type_name, type_name)


@pytest.fixture(scope="module")
def tables(request, data_dir, tmp_path_factory) -> Path:
    if request.param == "real":
        return data_dir / "sf0.001"
    tables_dir = tmp_path_factory.mktemp(request.param)
    write_edge_case_tables(tables_dir, empty=request.param == "empty")
    return tables_dir


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize(
    "tables",
    [
        "odd",
        *(
            pytest.param(dataset, marks=pytest.mark.slow)
            for dataset in ("real", "empty")
        ),
    ],
    indirect=True,
)
def test_query_matches_reference_sql(spark, split_hot_keys, tables, name):
    result_df = QUERIES[name](spark, str(tables))

    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )
    if SQL[name] is None:
        result_df.collect()
        return
    expected = connect_duckdb(tables).execute(SQL[name])
    assert result_df.columns == [column[0] for column in expected.description]
    assert [dtype for _, dtype in result_df.dtypes] == [
        to_spark_type(c[1]) for c in expected.description
    ]
    assert_rows(result_df, *expected.fetchall())


def test_only_estimates_and_models_lack_reference_sql():
    assert {name for name, sql in SQL.items() if sql is None} == {
        "catalog_change_rate_estimate",
        "churn_layout_advice",
        "churn_layout_scores",
        "stock_change_forecast",
        "stock_change_forecast_error",
        "touched_keys_estimate",
        "version_lifetime_quantiles",
    }
