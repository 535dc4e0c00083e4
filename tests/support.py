"""Helpers shared by the tests."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import tables
from quayside.sources.datasets import SCHEMAS
from quayside.workspace import Workspace

_SQL_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "VARCHAR[][]": "array<array<string>>",
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, so comparisons ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def local_path(uri: str) -> Path:
    return Path(unquote(urlsplit(uri).path))


def list_table_names(spark: SparkSession, workspace: Workspace) -> list[str]:
    return sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {workspace.database}").collect()
    )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a row that raises on evaluation, so one task fails during the write."""
    first_field = df.schema[0]
    failing_df = df.sparkSession.range(1).select(
        F.raise_error("bad row").cast(first_field.dataType).alias(first_field.name)
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


@contextmanager
def stop_at(statement_no: int) -> Iterator[None]:
    """Simulate a crash at the given table rename or drop (1-based). All later renames and drops fail too."""
    call_counter = count(1)

    def inject_crash(operation):
        def wrapper(*args):
            if next(call_counter) >= statement_no:
                raise SimulatedCrash
            operation(*args)

        return wrapper

    with patch.multiple(
        tables,
        rename_table=inject_crash(tables.rename_table),
        drop_table=inject_crash(tables.drop_table),
    ):
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, within floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SQL_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result_df.dtypes == expected_dtypes
        assert_rows_close(result_df.collect(), expected.fetchall())


def assert_rows_close(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(spark: SparkSession, job_group: str) -> int:
    """Count the rows scanned by a job group's completed jobs. A streaming query's job group is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None for value in row], floats


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted
