"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    rows = expected.fetchall()
    assert rows, "the data doesn't exercise this query"
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, rows)


def assert_counts_within_tolerance(counts: Counter, expected: dict) -> None:
    """Assert that only expected values occur and each count is within about six standard deviations of its mean."""
    assert set(counts) <= set(expected)
    for value, mean in expected.items():
        assert abs(counts[value] - mean) <= 6 * math.sqrt(mean) + 6, (
            value,
            counts[value],
            mean,
        )


def snapshot_files(directory: Path | str) -> dict[str, tuple[int, bytes]]:
    """Return each file's modification time and content, to verify that a job did not modify it."""
    files = (file for file in Path(directory).rglob("*") if file.is_file())
    return {
        str(file.relative_to(directory)): (file.stat().st_mtime_ns, file.read_bytes())
        for file in files
    }


def _count_rows(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, list) else value
