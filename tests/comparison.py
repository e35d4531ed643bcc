"""Helpers for running the reference SQL and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from lanecast.plans import plain_sql


def run_reference_sql(query_name: str, tables_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(plain_sql.statement(query_name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    float_cols = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
            )
