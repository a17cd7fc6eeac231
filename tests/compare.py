"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from annalake.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted
