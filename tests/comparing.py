"""Order-insensitive row comparisons with floating-point tolerance."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        relation = conn.sql(sql)
        return relation.columns, relation.fetchall()


def assert_rows(
    result: DataFrame | list[tuple], expected, tolerance: float = 2e-9
) -> None:
    """Assert that a result has the expected rows, in any order."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sorted(result, key=_row_sort_key)
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query."""
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} instead of {columns}"
    assert_rows(result_df, expected)


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dir: str
) -> None:
    """Assert that a job's output matches a DuckDB query on the tables in ``data_dir``."""
    try:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)
    except Exception as error:
        error.add_note(f"The tables were those in {data_dir}.")
        raise


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
