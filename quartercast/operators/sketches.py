"""Approximate feed-wide statistics using mergeable sketches, whose size is independent of a group's row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.operators.progress import HistoryScope, compute_daily_forecasts
from quartercast.operators.report import forecast_error
from quartercast.schemas import SERIES_KEYS, SERIES_DAY_KEYS

PERCENTILES = (50, 90, 99)

# A percentile's rank error is at most the row count divided by this value.
RANK_ACCURACY = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def _approx_percentiles(values: Column, suffix: str = "") -> list[Column]:
    estimates = F.percentile_approx(
        values, [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}{suffix}")
        for i, percentile in enumerate(PERCENTILES)
    ]


def estimate_error_quantiles(
    feed: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Estimate percentiles of absolute forecast error across all series for each day of the quarter."""
    return (
        compute_daily_forecasts(feed, HistoryScope.ALL, weight)
        .filter(all_not_null("quarter_proportion"))
        .groupBy(F.col("day_of_quarter").cast("int").alias("day_of_quarter"))
        .agg(
            F.count("*").alias("forecasts"),
            *_approx_percentiles(F.abs(forecast_error())),
        )
    )


def estimate_release_lag(feed: DataFrame) -> DataFrame:
    """Estimate hours from midnight UTC on periodend to release, per ticker and cadence, to help schedule jobs."""
    lag_micros = F.unix_micros("releaseddate") - F.unix_micros(
        dates.midnight_utc("periodend")
    )
    hours = F.col("hours")
    return (
        feed.filter(all_not_null("ticker", "duration", "periodend", "releaseddate"))
        .withColumn("hours", lag_micros / dates.MICROS_PER_HOUR)
        .groupBy("ticker", "duration")
        .agg(
            F.count("*").alias("releases"),
            F.max(hours).alias("max_hours"),
            *_approx_percentiles(hours, "_hours"),
        )
    )


def estimate_active_series(feed: DataFrame) -> DataFrame:
    """Estimate the number of distinct series and tickers reporting in each month, quarter and year.

    HyperLogLog sketches are built once per month, then merged into quarters and years.
    """
    monthly_sketches_df = (
        feed.filter(all_not_null(*SERIES_DAY_KEYS, "value"))
        .groupBy(F.trunc("periodend", "month").alias("month"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEYS), HLL_LOG_REGISTERS).alias(
                "series"
            ),
            F.hll_sketch_agg(F.xxhash64("ticker"), HLL_LOG_REGISTERS).alias("tickers"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    ]
    return (
        monthly_sketches_df.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )
