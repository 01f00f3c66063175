"""Helpers for comparing Spark results against DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tilestats.schemas import INPUT_TABLES
from tilestats.sources.tables import table_path


def shared_tables_dir(name: str) -> str:
    """Return the directory of the named shared test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all scalar columns, with floating-point columns last so rounding error cannot change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance; nulls must match."""
    actual, expected = (
        _sort_rows(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert (
            pa.types.is_nested(left.type) or left.type.id == right.type.id
        ), f"{name}: {left.type} and {right.type}"
        if pa.types.is_floating(left.type):
            both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
            matches = both_null | np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())],
                dtype=bool,
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, such as\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()}\n{expected.take(mismatch_indices[:2]).to_pylist()}"
        )
