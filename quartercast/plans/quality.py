"""Data quality checks and statistics for the feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.jobs.intake import validate_feed
from quartercast.operators import cadence, multi_cadence, quality, repairs, sketches
from quartercast.sources.feeds import read_feed
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import read_feeds, read_table, table_path


def _check_both_feeds(
    spark: SparkSession, tables: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    period_results_df, daily_results_df = (
        check(read_table(spark, tables, feed_name)).select(
            F.lit(feed_name).alias("feed"), "*"
        )
        for feed_name in ("period_feed", "day_feed")
    )
    return period_results_df.unionByName(daily_results_df)


def feed_row_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the period feed and return the quarantined rows with the rules they violate."""
    feed_df = read_feed(spark, table_path(tables, "period_feed"))
    return validate_feed(
        feed_df, f"{create_scratch_folder(spark, 'validation')}/feed"
    ).quarantine


def duplicate_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate periods in either feed, distinguishing identical values from conflicting ones."""
    return _check_both_feeds(spark, tables, quality.duplicate_periods)


def cumulative_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find rows in either feed whose running total differs from the previous total plus the row's value."""
    return _check_both_feeds(spark, tables, quality.cumulative_breaks)


def cumulative_reset_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Undo running-total resets in the period feed, since the daily conversion assumes totals never reset."""
    return repairs.undo_cumulative_resets(read_table(spark, tables, "period_feed"))


def label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find series in either feed whose labels are spelling variants of a series with more rows."""
    return _check_both_feeds(spark, tables, repairs.label_variants)


def period_end_conventions(spark: SparkSession, tables: str) -> DataFrame:
    """Infer whether each series uses inclusive (last day) or exclusive (next day) period end dates."""
    return repairs.infer_period_end_conventions(
        read_table(spark, tables, "period_feed")
    )


def period_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find missing periods, which would cause the next period's value to be spread over too many days."""
    return quality.find_period_gaps(
        read_table(spark, tables, "period_feed"),
        read_table(spark, tables, "cadence_ranks"),
    )


def day_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of consecutive calendar days missing from the day feed."""
    return quality.find_day_gaps(read_table(spark, tables, "day_feed"))


def cadence_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Find series that lose history because their finest cadence covers fewer days than another cadence."""
    return cadence.check_cadence_coverage(read_table(spark, tables, "period_feed"))


def cross_cadence_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile daily values derived from the finest cadence with the totals reported at other cadences."""
    return multi_cadence.reconcile_cadences(read_table(spark, tables, "period_feed"))


def feed_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each daily series lags behind the latest date in the feed, including updates."""
    return quality.check_freshness(read_feeds(spark, tables, "day_feed", "day_updates"))


def approx_active_series(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of the series and companies reporting in each month, quarter and year."""
    return sketches.estimate_active_series(
        read_feeds(spark, tables, "day_feed", "period_feed")
    )


def approx_release_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate release lag percentiles for each company and cadence."""
    return sketches.estimate_release_lag(
        read_feeds(spark, tables, "day_feed", "period_feed")
    )
