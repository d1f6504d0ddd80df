"""Helpers for building small test inputs and comparing results with expected rows or DuckDB output."""

import itertools
import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quartercast.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from quartercast.sources.store import Store

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def make_period_row(
    duration, periodend, value=1.0, cumulativevalue=None, **overrides
) -> dict:
    """Build a feed row, by default for series A/I. ``periodend`` may be an ISO date string."""
    end_date = (
        date.fromisoformat(periodend) if isinstance(periodend, str) else periodend
    )
    row = {
        "duration": duration,
        "periodend": end_date,
        "value": value,
        "cumulativevalue": cumulativevalue,
    }
    return {"ticker": "A", "indexname": "I"} | row | overrides


def days(start_date: str, end_date: str, value=1.0, **overrides) -> list[dict]:
    """Build daily rows for an inclusive date range. ``value`` may be a function of the date."""
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    dates = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [
        make_period_row(
            "Day", day, value(day) if callable(value) else value, **overrides
        )
        for day in dates
    ]


# A single series with daily values of 1 in January, 2 in February and 1 in March.
FIRST_QUARTER = [
    make_period_row("Month", "2024-01-01", 0.0, 100.0),
    make_period_row("Month", "2024-02-01", 31.0, 131.0),
    make_period_row("Month", "2024-03-01", 58.0, 189.0),
    make_period_row("Month", "2024-04-01", 31.0, 220.0),
    make_period_row("Quarter", "2024-04-01", 120.0, 220.0),
]


def make_arrow_table(rows: list[dict], schema=FEED_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema=FEED_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all standard tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_commit(number: int):
    """Inject a failure at the ``number``-th commit, after its data is written, and assert that the block raises."""
    commit_counter = itertools.count(1)
    original_commit = Store.commit

    def commit_or_fail(store: Store, *args) -> None:
        if next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        original_commit(store, *args)

    with mock.patch.object(Store, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple):
    non_float_key = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        round(float(f"{value:.7g}"), 5) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (
            data.collect() if isinstance(data, DataFrame) else data
            for data in (actual, expected)
        )
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as DuckDB returns for ``sql``."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())
