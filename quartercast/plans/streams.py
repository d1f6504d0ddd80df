"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs.intake import summarize_ingestion, read_ingested
from quartercast.jobs.refresh import DERIVED_DAYS
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.store import Store
from quartercast.sources.tables import read_table, stream_table
from quartercast.streaming import feeds, forecasts, monitors
from quartercast.streaming.sink import run_available_now


def stream_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest incoming CSV deliveries with exactly-once semantics and return a per-file summary."""
    output_dir = create_scratch_folder(spark, "ingest")
    lines_df = stream_table(spark, tables, "feed_lines")
    run_available_now(
        feeds.ingest_stream(
            lines_df, lambda: read_table(spark, tables, "feed_files"), output_dir
        )
    )
    return summarize_ingestion(read_ingested(spark, f"{output_dir}/{feeds.INGESTED}"))


def stream_day_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert streaming updates into the stored day feed, keeping the latest version of each day."""
    output_dir = create_scratch_folder(spark, "days")
    updates_df = stream_table(spark, tables, "day_updates")
    run_available_now(
        feeds.day_upsert_stream(
            updates_df, read_table(spark, tables, "day_feed"), output_dir
        )
    )
    return Store(spark, output_dir).read(feeds.LATEST_DAYS)


def stream_daily_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand incoming periods to daily rows, and recompute them when late or restated periods arrive."""
    output_dir = create_scratch_folder(spark, "expansion")
    run_available_now(
        feeds.expansion_stream(stream_table(spark, tables, "period_feed"), output_dir)
    )
    return Store(spark, output_dir).read(DERIVED_DAYS)


def stream_quarter_to_date(spark: SparkSession, tables: str) -> DataFrame:
    """Update quarter-to-date totals and run-rate forecasts as daily rows arrive."""
    output_dir = create_scratch_folder(spark, "totals")
    run_available_now(
        forecasts.quarter_to_date_stream(
            stream_table(spark, tables, "day_feed"), output_dir
        )
    )
    return Store(spark, output_dir).read(forecasts.RUNNING_TOTALS)


def stream_hybrid_nowcast(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a live blended forecast for new quarters, using a static seasonal curve fitted on historical data."""
    output_dir = create_scratch_folder(spark, "nowcast")
    updates_df = stream_table(spark, tables, "day_updates")
    run_available_now(
        forecasts.nowcast_stream(
            updates_df, read_table(spark, tables, "day_feed"), output_dir
        )
    )
    return Store(spark, output_dir).read(forecasts.NOWCASTS)


def stream_mid_quarter_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each mid-quarter run-rate estimate once, as soon as data for the quarter's third month arrives."""
    output_dir = create_scratch_folder(spark, "estimates")
    run_available_now(
        forecasts.mid_quarter_stream(
            stream_table(spark, tables, "day_updates"), output_dir
        )
    )
    return Store(spark, output_dir).read(forecasts.ESTIMATES)


def stream_arrival_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Count total, invalid and late updates per company and day."""
    output_dir = create_scratch_folder(spark, "arrivals")
    run_available_now(
        monitors.arrival_stream(stream_table(spark, tables, "day_updates"), output_dir)
    )
    return Store(spark, output_dir).read(monitors.ARRIVALS)


def stream_series_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when a series has no updates for three days, and close the alert when updates resume."""
    output_dir = create_scratch_folder(spark, "silences")
    run_available_now(
        monitors.silence_stream(stream_table(spark, tables, "day_updates"), output_dir)
    )
    return Store(spark, output_dir).read(monitors.SILENCE_PERIODS)
