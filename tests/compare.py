"""Helpers for comparing Spark results with DuckDB query results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files in ``data_dir``, exposed as views named after the files."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows. Floats use a tolerance, nulls must match, and NaN always fails."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not _is_float_or_list_type(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _is_float_or_list_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_column(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        actual, expected = pc.list_flatten(actual), pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_floating(actual.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-8,
            atol=1e-11,
            equal_nan=False,
            err_msg=name,
        )
    else:
        mismatch_mask = pc.not_equal(actual, expected)
        mismatches = [
            column.filter(mismatch_mask)[:3].to_pylist()
            for column in (actual, expected)
        ]
        assert not mismatches[
            0
        ], f"{name} has {mismatches[0]} in the place of {mismatches[1]}"


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
