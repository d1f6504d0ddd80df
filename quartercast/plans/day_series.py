"""Queries that repair, aggregate and compare daily series."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.models import episodes
from quartercast.operators import day_series
from quartercast.sources.tables import read_table


def day_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the daily feed and fill missing days from the running total."""
    return day_series.fill_day_gaps(read_table(spark, tables, "day_feed"))


def day_to_period_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily series into a period feed at weekly, monthly, quarterly and yearly cadence."""
    return day_series.roll_up_to_periods(read_table(spark, tables, "day_feed"))


def qtd_year_over_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each day's quarter-to-date value with the same point a year earlier."""
    return day_series.year_over_year(read_table(spark, tables, "day_feed"))


def shock_days(spark: SparkSession, tables: str) -> DataFrame:
    """Detect days that are outliers relative to the series' baseline for that weekday."""
    return day_series.shock_days(read_table(spark, tables, "day_feed"))


def level_episode_history(spark: SparkSession, tables: str) -> DataFrame:
    """Segment each series' weeks into stable episodes, retrospectively separating transient shocks and level shifts."""
    return episodes.detect_level_episodes(read_table(spark, tables, "day_feed"))


def approx_chart_series(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each cumulative series for charting."""
    return day_series.downsample_cumulative_series(
        read_table(spark, tables, "day_feed")
    )
