"""Helpers for comparing a DataFrame with DuckDB query results or expected rows."""

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.catalog import with_shared_views
from cabstand.session import overriding

TABLES = (
    "yellow_trips",
    "green_trips",
    "yellow_reissues",
    "trip_csv_lines",
    "zone_lookup",
)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def query_rows(query: str, folder: str) -> list[tuple]:
    """Run a query against the shared views and return its rows."""
    return rows(run_sql(with_shared_views(query), folder))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(table: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = _to_arrow(table)
    expected = run_sql(sql, folder)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_rows(rows(actual), rows(expected))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame that scans one table and return the scan's output row count."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with overriding(df.sparkSession, overrides):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


@dataclass
class ExecutionMetrics:
    stages: int = 0
    rows_read: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Count the stages run and rows read from files. Metrics are populated when the block exits."""
    metrics = ExecutionMetrics()
    tag = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.stages += stage.numCompleteTasks() > 0
        metrics.rows_read += stage.inputRecords()
