"""Reconciliation and calibration of the day feed against officially reported quarter totals."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators import official
from quartercast.sources.tables import read_table


def _read_days_and_totals(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "day_feed"), read_table(
        spark, tables, "official_totals"
    )


def official_total_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the day feed's quarter totals with the official totals."""
    return official.reconcile_with_official(*_read_days_and_totals(spark, tables))


def official_benchmarked_days(spark: SparkSession, tables: str) -> DataFrame:
    """Rescale daily values so that each quarter sums to its official total."""
    return official.benchmark_days(*_read_days_and_totals(spark, tables))


def official_total_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each quarter's official total from its feed total, calibrated on prior quarters."""
    return official.calibrate_to_official(*_read_days_and_totals(spark, tables))


def forecast_vs_official(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each mid-quarter forecast with the total that the company first reported."""
    return official.forecast_vs_official(*_read_days_and_totals(spark, tables))
