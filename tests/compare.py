"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shopclock.catalog import Job, get_reference_sql


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order. Structs become dictionaries, and timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, str(value)) for value in row])


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-12
) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
        )

    assert collect_sorted_rows(result) == [
        tuple(map(approx_if_float, row)) for row in sort_rows(expected)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_equals_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result is non-empty and matches the columns, types and rows of the job's reference SQL."""
    expected = run_sql(get_reference_sql(job), data_dir)
    assert expected.num_rows > 0
    assert (
        result.dtypes
        == result.sparkSession.createDataFrame(expected.slice(0, 0)).dtypes
    )
    assert_rows(result, collect_sorted_rows(expected))
