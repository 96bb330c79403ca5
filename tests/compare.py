"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.queries.sql import load_sql_statement
from rankcast.sources.tables import INPUT_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_library_sql(data_dir: str | Path, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB."""
    return run_sql(data_dir, load_sql_statement(statement_name))


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Convert the rows to tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    normalized_rows = [tuple(map(_strip_timezone, row)) for row in rows]
    return sorted(normalized_rows, key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal in any order, comparing floats within ``tolerance``."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        matches = [
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"\n     got {actual_row}\nexpected {expected_row}"


def read_export(export_dir: Path) -> pd.DataFrame:
    """Read and concatenate a directory's CSV files in file name order."""
    return pd.concat(
        map(pd.read_csv, sorted(export_dir.glob("*.csv"))), ignore_index=True
    )


def spearman(df: pd.DataFrame, x_col: str, y_col: str) -> float:
    """Return the Spearman rank correlation of two columns, ignoring rows where either is null."""
    return df[[x_col, y_col]].corr(method="spearman").iloc[0, 1]


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    rounded = [round(value, 5) if isinstance(value, float) else value for value in row]
    return tuple((value is not None, value) for value in rounded)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
