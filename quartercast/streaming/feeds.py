"""Streaming jobs that maintain the stored feeds and the derived day table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quartercast.jobs.intake import ingest_deliveries
from quartercast.jobs.refresh import DERIVED_DAYS, apply_periods
from quartercast.jobs.upsert import upsert_latest
from quartercast.operators.versions import VERSION_COLUMNS, day_rows
from quartercast.schemas import (
    PERIOD_KEYS,
    SERIES_DAY_KEYS,
    get_feed_fields,
    build_schema,
)
from quartercast.sources.deliveries import split_headers_and_lines, stream_deliveries
from quartercast.sources.filesystem import exists, contains_data, make_folder
from quartercast.sources.scratch import passing_folder
from quartercast.sources.store import Store, Table
from quartercast.sources.tables import BATCH_BYTES
from quartercast.streaming.sink import write_to_store, open_store

LATEST_DAYS = Table(
    "latest_days",
    build_schema(
        *get_feed_fields(*SERIES_DAY_KEYS, "value", "cumulativevalue", "releaseddate")
    ),
    SERIES_DAY_KEYS,
    dated_by="periodend",
)

# The subfolder of a stream's location that ``jobs.intake.read_ingested`` reads.
INGESTED = "ingested"


def ingest_stream(
    lines: DataFrame, read_files: Callable[[], DataFrame], location: str
) -> DataStreamWriter:
    """Write each incoming line exactly once, either as a typed record or to quarantine.

    ``read_files`` is called for every micro-batch to pick up the headers of new deliveries; a file must be
    listed in its result before the file's lines arrive.
    """
    return _ingest_batches(
        lines,
        location,
        lambda batch, output: ingest_deliveries(read_files(), batch, output),
    )


def ingest_folder_stream(
    spark: SparkSession, folder: str, location: str, batch_bytes: int = BATCH_BYTES
) -> DataStreamWriter:
    """Ingest CSV files from a monitored folder, like ``ingest_stream``. Files must be complete when they appear."""

    def ingest(batch: DataFrame, output: str) -> None:
        with passing_folder(batch.sparkSession, "lines") as staging_folder:
            ingest_deliveries(*split_headers_and_lines(batch, staging_folder), output)

    return _ingest_batches(
        stream_deliveries(spark, folder, batch_bytes), location, ingest
    )


def _ingest_batches(
    stream: DataFrame, location: str, ingest: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Write each micro-batch to its own folder, which a replay overwrites so that retries are idempotent."""
    output_root = f"{location}/{INGESTED}"
    if contains_data(stream.sparkSession, output_root) and not exists(
        stream.sparkSession, f"{location}/checkpoint"
    ):
        raise ValueError(
            f"the checkpoint at {location} is missing, so its deliveries would be taken in twice"
        )
    make_folder(stream.sparkSession, output_root)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: ingest(batch, f"{output_root}/batch={batch_id}")
    )
    return writer.option("checkpointLocation", f"{location}/checkpoint")


def day_upsert_stream(
    updates: DataFrame, feed: DataFrame, location: str
) -> DataStreamWriter:
    """Upsert the latest version of each day into ``LATEST_DAYS``, bootstrapping a new table from ``feed``."""

    def upsert_days(store: Store, days: DataFrame) -> None:
        upsert_latest(store, LATEST_DAYS, days, VERSION_COLUMNS)

    initial_store = open_store(feed.sparkSession, location, LATEST_DAYS)
    if not initial_store.has(LATEST_DAYS):
        upsert_days(initial_store, day_rows(feed))
        initial_store.commit()
    return write_to_store(
        day_rows(updates).select(*SERIES_DAY_KEYS, *VERSION_COLUMNS),
        location,
        LATEST_DAYS,
        upsert_days,
    )


def expansion_stream(periods: DataFrame, location: str) -> DataStreamWriter:
    """Maintain ``jobs.refresh.DERIVED_DAYS`` as the daily expansion of all periods received so far.

    A late-arriving period splits the date range it falls into, and a finer cadence replaces the series'
    previously derived days.
    """
    return write_to_store(
        periods.select(*PERIOD_KEYS, *VERSION_COLUMNS),
        location,
        DERIVED_DAYS,
        apply_periods,
    )
