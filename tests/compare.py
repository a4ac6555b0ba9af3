"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.sources.tables import INPUT_TABLES


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_sql(data_dir, sql, **extra_tables).columns
            )
        )
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the query result, ignoring row order.

    The query must return rows, so that the comparison cannot pass vacuously.
    """
    expected = run_sql(data_dir, sql)
    assert expected.num_rows, "the tables give this statement no rows"
    assert_same_rows(actual_df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order. Only floats are compared with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            within_tolerance = (
                name in float_columns and None not in pair and _is_close(*pair)
            )
            assert (
                within_tolerance or pair[0] == pair[1]
            ), f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"


def _is_close(actual: float, expected: float) -> bool:
    return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
