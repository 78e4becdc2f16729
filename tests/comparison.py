"""Compares a job's output with its reference SQL, run in DuckDB on the same tables."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulseward.schemas import TABLE_SCHEMAS


def run_sql(
    sql: str, data_dir: str | Path, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _normalize_table(
        actual if isinstance(actual, pa.Table) else actual.toArrow()
    )
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{name}: {actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
