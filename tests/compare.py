"""Helpers for comparing Spark results with reference SQL queries and with each other."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement and return its columns, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        types = [str(data_type).lower() for data_type in result.types]
        return (
            list(zip(result.columns, [_SPARK_TYPES.get(name, name) for name in types])),
            result.fetchall(),
        )


def sql_records(statement: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(statement, data_dir)
    return [dict(zip((name for name, _ in columns), row)) for row in rows]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual, expected = (
        sorted(map(_normalise_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def list_data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each non-hidden Parquet file under `folder` to its modification time."""
    parquet_files = {
        path.relative_to(folder): path
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in parquet_files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalise_row(row: Sequence) -> tuple:
    return tuple(
        round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def measure_shuffle_bytes(spark, action) -> int:
    """Return the number of shuffle bytes written while `action` runs."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
