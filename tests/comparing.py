"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.tables import SOURCE_TABLES


def run_duckdb_query(folder, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the source tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result) -> list[tuple]:
    """Return the sorted rows of a DataFrame or Arrow table, with nulls first and NaN as text."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_normalize_nan(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [_value_sort_key(value) for value in row]
    )


def assert_matches_sql(df, folder, sql: str) -> None:
    """Assert that `df` and `sql` give the same schema and rows, within a tolerance for floats."""
    actual = df.toArrow()
    expected = run_duckdb_query(folder, sql)
    assert _describe_schema(actual) == _describe_schema(
        expected
    ), f"{_describe_schema(actual)} != {_describe_schema(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{column.name} {column.type}" for column in table.schema]


def _normalize_nan(value):
    return "NaN" if value != value else value


def _value_sort_key(value) -> tuple:
    if value is None or value == "NaN":
        return (0 if value is None else 2,)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
