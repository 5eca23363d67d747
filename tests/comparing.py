"""Order-insensitive comparison of DataFrames against DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in df.select(column).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for floats only."""
    with database(data_dir) as connection:
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        schema = list(
            zip(
                result.columns,
                (SQL_TO_SPARK_TYPES.get(dtype, dtype) for dtype in types),
            )
        )
        expected = Counter(result.fetchall())
    assert df.dtypes == schema

    actual = collect_row_counts(df)
    unexpected = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"unexpected {unexpected[:3]} of {len(unexpected)}, missing {missing[:3]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
