"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelcast.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, with a float tolerance. Also compare schemas if ``expected`` is a table."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if not isinstance(expected, pa.Table):
        schema = pa.schema(zip(actual_table.schema.names, actual_table.schema.types))
        expected = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in expected], schema
        )
    assert actual_table.schema.names == expected.schema.names
    assert (
        actual_table.schema.types == expected.schema.types
    ), f"{actual_table.schema.types} != {expected.schema.types}"
    assert (
        actual_table.num_rows == expected.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual_table.schema.names, key=float_columns.__contains__)
    ]
    actual_table, expected = actual_table.sort_by(sort_keys), expected.sort_by(
        sort_keys
    )
    for name in actual_table.schema.names:
        if name in float_columns:
            assert (
                actual_table[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_table[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_table[name].equals(
                expected[name]
            ), f"{name} differs: {_first_difference(actual_table, expected, name)}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> tuple[dict, dict]:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0][column] != pair[1][column]
    )
