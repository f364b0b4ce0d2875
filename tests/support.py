"""Helpers for comparing results with DuckDB and with plain Python."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def plain(value):
    """Recursively convert Spark or DuckDB rows, structs and lists to nested tuples."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB query result, ignoring row order and float rounding error."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        expected = to_multiset(relation.fetchall())
    actual = to_multiset(result_df)

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
        )

    def is_close(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    extra = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    message = f"{data_dir}: {len(extra)} extra rows such as {extra[:3]}, {len(missing)} missing such as {missing[:3]}"
    assert len(extra) == len(missing), message
    assert all(
        all(map(is_close, left, right))
        for left, right in zip(extra, missing, strict=True)
    ), message


def read_json_records(directory: str) -> list[dict]:
    """Read JSON Lines records from the part files in ``directory``, in filename order."""
    paths = sorted(Path(directory.removeprefix("file:")).glob("part-*"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time, so tests can detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory.removeprefix("file:")).rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add an assertion to ``df`` that fails any task that computes its rows."""
    return df.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )
