"""Helpers for comparing query results as multisets of rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates. Doubles are compared with a tolerance."""
    actual, expected = (
        sorted(rows, key=_row_sort_key)
        for rows in (collect_tuples(result_df), map(tuple, expected))
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(query).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))


def _row_sort_key(row: tuple) -> list:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_float_values),
        [f"{value + 0:.6e}" for value in row if isinstance(value, float)],
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
