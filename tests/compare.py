"""Helpers for asserting that a Spark result has the same columns, types and rows as a DuckDB query."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding doubles to ten significant digits."""
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        to_multiset(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    unexpected = actual - expected
    missing = expected - actual
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} rows too many, such as {str(list(unexpected)[:3])[:1000]}; "
            f"{missing.total()} rows lacking, such as {str(list(missing)[:3])[:1000]}"
        )


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, normalize_json: bool = False
) -> None:
    """Assert that the result matches a DuckDB query. ``normalize_json`` compares the last column as JSON, not text."""
    relation = connect(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types)), (
        result_df.dtypes,
        relation.columns,
        expected_types,
    )
    actual, expected = result_df.collect(), relation.fetchall()
    if normalize_json:
        actual, expected = (
            [
                (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True))
                for row in rows
            ]
            for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
