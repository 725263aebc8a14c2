"""Helpers to compare Spark and DuckDB results, ignoring row order and floating-point error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_sku_bills",
    "raw_project_usage",
    "dim_regions",
    "export_files",
    "region_updates",
    "usage_quantities",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicate counts."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_same_rows(actual_table.to_pylist(), expected_table.to_pylist())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order.

    Rows are tuples or dictionaries in column order. ``actual`` may also be a DataFrame.
    """
    if isinstance(actual, DataFrame):
        actual = actual.toArrow().to_pylist()
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_base_type(data_type: pa.DataType) -> str:
        return str(data_type).split("[")[0].split("<")[0]

    return [(field.name, get_base_type(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_number(value) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first so rounding error cannot reorder rows that differ on them."""
    dimensions = [
        repr(v) for v in row if not _is_number(v) and not isinstance(v, tuple)
    ]
    return dimensions, [float(f"{v:.9g}") for v in row if _is_number(v)]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if _is_number(a) and _is_number(b):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
    return a == b
