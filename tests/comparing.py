"""Compare tables regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mailwinnow.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*table.to_pydict().values()))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
