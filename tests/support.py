"""Assertion helpers and simple, unoptimized reference implementations for tests."""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from stallwatch import crosscheck
from stallwatch.sources.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Interruption(Exception):
    """Raised by a test to simulate a failure partway through a job."""


def interrupt(*arguments, **keywords):
    raise Interruption


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement over ``data_dir`` and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in INPUT_TABLES:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def read_sql_rows(data_dir: str, relation: str) -> list[tuple]:
    """Return the rows of a raw input table, or the result of running one of the library's SQL files."""
    return run_sql(
        data_dir,
        (
            f"FROM {relation}"
            if relation in INPUT_TABLES
            else crosscheck.statement(relation)
        ),
    )[1]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""

    def sort_rows(rows) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(
            map(tuple, rows),
            key=lambda row: [(0, 0) if value is None else (1, value) for value in row],
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    assert sort_rows(actual) == [
        tuple(map(approx_if_float, row)) for row in sort_rows(expected)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by the jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def load_with_python(table: str, csv_text: str) -> tuple[list[tuple], int]:
    """Parse an export with Python's CSV reader and return the valid rows and the number of rejected records."""

    def parse_value(value: str | None, dtype: str):
        if not value or dtype == "string":
            return value or None
        if dtype == "timestamp_ntz":
            timestamp = datetime.fromisoformat(value)
            if timestamp.isoformat(" ", "seconds") != value:
                raise ValueError(value)
            return timestamp
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value):
            raise ValueError(value)
        return int(value) if dtype == "int" else Decimal(value)

    header, *records = filter(
        None, csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
    )
    rows = []
    for record in records:
        try:
            raw_row = dict(zip(header, record, strict=True))
            rows.append(
                tuple(
                    parse_value(raw_row.get(f.name), f.dataType.simpleString())
                    for f in INPUT_TABLES[table]
                )
            )
        except ValueError:
            continue
    return rows, len(records) - len(rows)


def drop_invalid_keys(rows: list[tuple]) -> list[tuple]:
    key_counts = Counter(row[0] for row in set(rows))
    return [row for row in set(rows) if row[0] is not None and key_counts[row[0]] == 1]
