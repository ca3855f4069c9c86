"""Helpers for collecting job results and comparing them with their SQL definitions."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.sources.tables import SCHEMAS, table_path
from pulsefold.sql_definitions import load_sql_definition


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    rows = (tuple(row.values()) for row in records(df.select(*columns or df.columns)))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and float error from summation order."""
    actual = _canonicalize(df.toArrow())
    expected = _canonicalize(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _canonicalize(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
