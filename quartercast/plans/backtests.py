"""Backtesting queries that measure historical forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import backtest, sketches
from quartercast.sources.tables import read_table


def backtest_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute MAPE, RMSE and bias of the mid-quarter forecast for each series."""
    return backtest.accuracy_by_series(read_table(spark, tables, "day_feed"))


def accuracy_by_day_of_quarter(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the error of each forecast method by day of the quarter."""
    return backtest.accuracy_by_day_of_quarter(read_table(spark, tables, "day_feed"))


def forecast_settling_day(spark: SparkSession, tables: str) -> DataFrame:
    """Find the day from which each quarter's forecast stayed within 5% of the actual total."""
    return backtest.compute_convergence_days(read_table(spark, tables, "day_feed"))


def blend_weight_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute forecast error at blend weights from 0 to 1 for each index name."""
    return backtest.blend_weight_sweep(read_table(spark, tables, "day_feed"))


def worst_forecast_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 mid-quarter forecasts with the largest errors in each quarter."""
    return backtest.get_largest_forecast_errors(read_table(spark, tables, "day_feed"))


def index_forecast_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Sum mid-quarter forecasts and actual totals across tickers for each index name."""
    return backtest.roll_up_by_index(read_table(spark, tables, "day_feed"))


def seasonal_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the stability of each series' seasonality for the same quarter across years."""
    return backtest.seasonal_stability(read_table(spark, tables, "day_feed"))


def even_spread_error(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the error of evenly allocated weekly, monthly and quarterly totals against actual daily values."""
    return backtest.even_spread_error(read_table(spark, tables, "day_feed"))


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate forecast error percentiles for each day of the quarter."""
    return sketches.estimate_error_quantiles(read_table(spark, tables, "day_feed"))
