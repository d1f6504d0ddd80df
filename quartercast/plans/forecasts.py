"""Quarterly forecasts computed from daily data."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs.quarterly import run_quarterly, run_replay
from quartercast.jobs.stages import run_stages
from quartercast.operators import (
    error_bands,
    expansion,
    forecast_variants,
    layout,
    progress,
    report,
)
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import read_table, table_path


def quarterly_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the quarterly job and return the mid-quarter report of blended run-rate and seasonal forecasts."""
    output_dir = create_scratch_folder(spark, "quarterly")
    return run_quarterly(
        spark, table_path(tables, "day_feed"), f"{output_dir}/report"
    ).report


def forecast_timeline_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the quarterly job and return the daily timeline of all three forecasts and the forecast error."""
    output_dir = create_scratch_folder(spark, "timeline")
    source_path = table_path(tables, "day_feed")
    return run_quarterly(
        spark,
        source_path,
        f"{output_dir}/report",
        timeline_output=f"{output_dir}/timeline",
    ).timeline


def feed_to_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the period feed to daily rows, write them out, then build the mid-quarter report from them."""
    output_dir = create_scratch_folder(spark, "stages")
    return run_stages(
        spark,
        table_path(tables, "period_feed"),
        f"{output_dir}/days",
        f"{output_dir}/report",
    )


def point_in_time_replay_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the daily and quarterly jobs against final totals, using periods published as of each mid-quarter."""
    return run_replay(
        spark,
        table_path(tables, "period_feed"),
        f"{create_scratch_folder(spark, 'replay')}/forecasts",
    )


def mid_quarter_report(spark: SparkSession, tables: str) -> DataFrame:
    """Build the mid-quarter report directly from the period feed, without writing or shuffling daily rows."""
    daily_df = expansion.expand_to_days(read_table(spark, tables, "period_feed"))
    return report.mid_quarter_report(layout.as_feed_rows(daily_df), unique_days=True)


def quarter_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total and feed coverage for each series and calendar quarter."""
    return progress.compute_quarter_totals(read_table(spark, tables, "day_feed"))


def quarter_to_date(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each day's position, running total and share within its quarter, and flag the mid-quarter row."""
    return progress.compute_quarter_to_date(read_table(spark, tables, "day_feed"))


def seasonal_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each series' average cumulative share of the quarter total by day of quarter."""
    return progress.compute_seasonal_curve(read_table(spark, tables, "day_feed"))


def matching_quarter_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mid-quarter forecasts from the same quarter of prior years, without look-ahead bias."""
    return forecast_variants.matching_quarter_forecast(
        read_table(spark, tables, "day_feed")
    )


def calendar_day_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily forecasts aligned by calendar day, so gaps and duplicates don't shift the seasonal curve."""
    return forecast_variants.calendar_day_forecast(
        read_table(spark, tables, "day_feed")
    )


def as_released_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time run-rate forecasts using only data published as of each mid-quarter."""
    return forecast_variants.as_released_forecast(read_table(spark, tables, "day_feed"))


def current_quarter_nowcast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each series' current quarter as of its latest day."""
    return forecast_variants.current_quarter_nowcast(
        read_table(spark, tables, "day_feed")
    )


def custom_quarter_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mid-quarter forecasts using each company's fiscal calendar."""
    daily_df = read_table(spark, tables, "day_feed")
    period_df = read_table(spark, tables, "period_feed")
    return forecast_variants.fiscal_quarter_forecast(daily_df, period_df)


def pooled_curve_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mid-quarter forecasts, using a curve pooled by index name for series with little history."""
    return forecast_variants.pooled_curve_forecast(
        read_table(spark, tables, "day_feed")
    )


def smoothed_run_rate_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily forecasts from an exponentially smoothed run rate that carries over between quarters."""
    return forecast_variants.smoothed_run_rate_forecast(
        read_table(spark, tables, "day_feed")
    )


def forecast_error_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an 80% error band for each mid-quarter forecast from prior forecasts of the same index name."""
    return error_bands.forecast_error_bands(read_table(spark, tables, "day_feed"))
