"""Streams produce the same final tables regardless of batching, redelivery or interruption."""

import shutil
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quartercast.jobs.intake import summarize_ingestion, read_ingested
from quartercast.jobs.refresh import DERIVED_DAYS
from quartercast.plans import streams_sql
from quartercast.schemas import TABLE_SCHEMAS, UPDATES_SCHEMA
from quartercast.sources.store import Store, Table
from quartercast.sources.tables import read_table, stream_reader
from quartercast.streaming import feeds, forecasts, monitors
from quartercast.streaming.sink import run_available_now
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_period_row,
    stop_at_commit,
)


@dataclass(frozen=True)
class StreamCase:
    """A streaming job under test; ``start`` builds it from the ``source`` stream, the day feed and a location."""

    source: str
    start: Callable[[DataFrame, DataFrame, str], DataStreamWriter]
    table: Table
    sql: str


def _without_history(build_writer: Callable[[DataFrame, str], DataStreamWriter]):
    return lambda stream_df, _, location: build_writer(stream_df, location)


STREAM_CASES = [
    StreamCase(
        "day_updates",
        feeds.day_upsert_stream,
        feeds.LATEST_DAYS,
        streams_sql.LATEST_DAYS,
    ),
    StreamCase(
        "period_feed",
        _without_history(feeds.expansion_stream),
        DERIVED_DAYS,
        streams_sql.DERIVED_DAYS,
    ),
    StreamCase(
        "day_feed",
        _without_history(forecasts.quarter_to_date_stream),
        forecasts.RUNNING_TOTALS,
        streams_sql.RUNNING_TOTALS,
    ),
    StreamCase(
        "day_updates",
        forecasts.nowcast_stream,
        forecasts.NOWCASTS,
        streams_sql.NOWCASTS,
    ),
    StreamCase(
        "day_updates",
        _without_history(forecasts.mid_quarter_stream),
        forecasts.ESTIMATES,
        streams_sql.PUBLISHED_ESTIMATES,
    ),
    StreamCase(
        "day_updates",
        _without_history(monitors.arrival_stream),
        monitors.ARRIVALS,
        streams_sql.ARRIVALS,
    ),
    StreamCase(
        "day_updates",
        _without_history(monitors.silence_stream),
        monitors.SILENCE_PERIODS,
        streams_sql.ARRIVAL_GAPS,
    ),
]


class StreamHarness:
    """Manage a file stream's input directory and the output location of the job that reads it."""

    def __init__(self, spark, base_dir: Path, source: str):
        self.folder = base_dir / "inbox"
        self.location = str(base_dir / "job")
        self.folder.mkdir()
        self.rows = spark.readStream.schema(TABLE_SCHEMAS[source]).parquet(
            str(self.folder)
        )

    def deliver(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and Spark committing it."""
        latest_commit = max(Path(self.location, "checkpoint", "commits").glob("[0-9]*"))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def split_into_thirds(tables_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table 30/60/10 in stored order. Updates are stored in arrival order, with redeliveries last."""
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return [
        table[start:end]
        for start, end in pairwise(
            len(table) * percent // 100 for percent in (0, 30, 90, 100)
        )
    ]


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.table.name)
def test_stream_matches_reference_sql_after_replay_and_crash(
    spark, tmp_path, messy_tables, stream
):
    harness = StreamHarness(spark, tmp_path, stream.source)
    first_batch, second_batch, third_batch = split_into_thirds(
        messy_tables, stream.source
    )

    def run_stream() -> None:
        run_available_now(
            stream.start(
                harness.rows,
                read_table(spark, messy_tables, "day_feed"),
                harness.location,
            )
        )

    harness.deliver(first_batch)
    run_stream()
    harness.forget_last_batch()
    harness.deliver(second_batch)
    run_stream()
    harness.deliver(third_batch)
    with stop_at_commit(1):
        run_stream()
    run_stream()
    assert_matches_sql(
        Store(spark, harness.location).read(stream.table), stream.sql, messy_tables
    )


def test_store_rejects_different_stream_or_new_checkpoint(
    spark, tmp_path, messy_tables
):
    harness = StreamHarness(spark, tmp_path, "day_updates")
    harness.deliver(split_into_thirds(messy_tables, "day_updates")[0])
    run_available_now(monitors.arrival_stream(harness.rows, harness.location))
    with pytest.raises(ValueError, match="stream arrivals, not silences"):
        monitors.silence_stream(harness.rows, harness.location)
    without_checkpoint = shutil.copytree(
        harness.location, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="checkpoint .*, not a new one"):
        monitors.arrival_stream(harness.rows, str(without_checkpoint))


def test_backlog_is_processed_in_bounded_batches_without_state_store(
    spark, tmp_path, messy_tables
):
    harness = StreamHarness(spark, tmp_path, "day_feed")
    for batch in split_into_thirds(messy_tables, "day_feed"):
        harness.deliver(batch)
    throttled_df = (
        stream_reader(spark, batch_bytes=1)
        .schema(TABLE_SCHEMAS["day_feed"])
        .parquet(str(harness.folder))
    )
    run_available_now(forecasts.quarter_to_date_stream(throttled_df, harness.location))
    store = Store(spark, harness.location)
    assert (
        store.last_batch == 2
        and not Path(harness.location, "checkpoint", "state").exists()
    )
    assert_matches_sql(
        store.read(forecasts.RUNNING_TOTALS), streams_sql.RUNNING_TOTALS, messy_tables
    )


def test_replayed_lines_are_ingested_once(spark, tmp_path, messy_tables):
    harness = StreamHarness(spark, tmp_path, "feed_lines")
    for batch in split_into_thirds(messy_tables, "feed_lines")[::-1]:
        harness.deliver(batch)
        run_available_now(
            feeds.ingest_stream(
                harness.rows,
                lambda: read_table(spark, messy_tables, "feed_files"),
                harness.location,
            )
        )
        harness.forget_last_batch()
    run_available_now(
        feeds.ingest_stream(
            harness.rows,
            lambda: read_table(spark, messy_tables, "feed_files"),
            harness.location,
        )
    )
    summary_df = summarize_ingestion(
        read_ingested(spark, f"{harness.location}/{feeds.INGESTED}")
    )
    assert_matches_sql(summary_df, streams_sql.INGEST_SUMMARY, messy_tables)
    assert summary_df.filter("file_id = -1").isEmpty()
    without_checkpoint = shutil.copytree(
        harness.location, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="taken in twice"):
        feeds.ingest_folder_stream(spark, str(harness.folder), str(without_checkpoint))


def test_silence_alert_opens_after_three_days_and_closes_when_data_resumes(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "day_updates")
    start = datetime(2025, 1, 1)

    def process_arrivals(**hour_offsets: int) -> DataFrame:
        rows = [
            make_period_row(
                "Day",
                None,
                ticker=ticker,
                update_id=hour,
                arrived_at=start + timedelta(hours=hour),
            )
            for ticker, hour in hour_offsets.items()
        ]
        harness.deliver(make_arrow_table(rows, UPDATES_SCHEMA))
        run_available_now(monitors.silence_stream(harness.rows, harness.location))
        return (
            Store(spark, harness.location)
            .read(monitors.SILENCE_PERIODS)
            .drop("indexname")
        )

    assert_same_rows(process_arrivals(A=0, B=72), [])
    assert_same_rows(process_arrivals(B=73), [("A", start, None)])
    assert_same_rows(
        process_arrivals(A=96), [("A", start, start + timedelta(hours=96))]
    )
