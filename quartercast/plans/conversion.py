"""Queries that convert period data to daily rows."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs import daily
from quartercast.operators import (
    cadence,
    expansion,
    layout,
    multi_cadence,
    repairs,
    shaped_expansion,
)
from quartercast.sources.feeds import write_feed
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import read_table, table_path


def daily_conversion_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job to convert mixed cadences to daily rows in the feed schema, preserving period totals."""
    output_dir = create_scratch_folder(spark, "daily")
    return daily.run_daily(
        spark, table_path(tables, "period_feed"), f"{output_dir}/days"
    ).days


def cumulative_chart_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job and return its chart output: daily cumulative values for each series."""
    output_dir = create_scratch_folder(spark, "chart")
    source_path = table_path(tables, "period_feed")
    return daily.run_daily(
        spark,
        source_path,
        f"{output_dir}/days",
        chart_output=f"{output_dir}/chart.parquet",
    ).chart


def dry_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that the daily and quarterly jobs would read and write for each ticker."""
    return daily.dry_run(spark, table_path(tables, "period_feed"))


def feed_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the period feed as CSV with a header and read it back losslessly."""
    return write_feed(
        read_table(spark, tables, "period_feed"),
        f"{create_scratch_folder(spark, 'export')}/feed",
    )


def finest_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cadence that the daily conversion selects for each series."""
    return cadence.get_finest_cadence(read_table(spark, tables, "period_feed"))


def finest_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the feed to each series' finest cadence using the default ranking."""
    return cadence.filter_to_finest_cadence(read_table(spark, tables, "period_feed"))


def finest_rows_own_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Filter the feed to each series' finest cadence using a custom ranking."""
    return cadence.filter_to_finest_cadence(
        read_table(spark, tables, "period_feed"),
        read_table(spark, tables, "cadence_ranks"),
    )


def duration_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """List each duration label in the feed with its rank and the number of series converted from it."""
    return cadence.profile_durations(read_table(spark, tables, "period_feed"))


def period_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date range and daily rate of each period selected for conversion."""
    return expansion.get_period_spans(read_table(spark, tables, "period_feed"))


def daily_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each series from its finest cadence into evenly allocated daily values and running totals."""
    return expansion.expand_to_days(read_table(spark, tables, "period_feed"))


def daily_expansion_own_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Expand periods to daily rows using a custom cadence ranking."""
    ranking_df = read_table(spark, tables, "cadence_ranks")
    return expansion.expand_to_days(
        read_table(spark, tables, "period_feed"), ranking_df
    )


def calendar_aligned_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand periods to daily rows in the correct quarter, even when a sender uses inclusive period end dates."""
    return repairs.expand_to_aligned_days(read_table(spark, tables, "period_feed"))


def feed_with_day_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Union the original rows at all cadences with the derived daily rows."""
    feed = read_table(spark, tables, "period_feed")
    return layout.with_day_rows(feed, expansion.expand_to_days(feed))


def spliced_cadence_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand periods to daily rows using the finest cadence available on each day."""
    return multi_cadence.splice_cadences(read_table(spark, tables, "period_feed"))


def smooth_daily_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand periods to the smoothest daily series that preserves period totals."""
    return shaped_expansion.expand_to_smooth_days(
        read_table(spark, tables, "period_feed")
    )


def multi_cadence_raking(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate weekly totals to days and rake the daily values to match monthly totals."""
    return multi_cadence.rake_weeks_to_months(read_table(spark, tables, "period_feed"))
