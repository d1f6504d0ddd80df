"""Backtests of forecast accuracy and checks of the underlying model assumptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import (
    DEFAULT_WEIGHT,
    ERROR_DECIMALS,
    blend_forecasts,
    relative_error,
)
from quartercast.operators.progress import (
    HistoryScope,
    compute_daily_forecasts,
    get_mid_quarter_snapshots,
    summarise_quarters,
)
from quartercast.operators.report import forecast_error
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS, SERIES_QUARTER_KEYS

SPREAD_DURATIONS = ("Week", "Month", "Quarter")


def filter_scorable(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts whose quarter has data from its first to its last day and a nonzero total."""
    return forecasts.filter(F.col("is_complete") & (F.col("quarter_total") != 0))


def get_blendable_snapshots(feed: DataFrame) -> DataFrame:
    """Return scorable snapshots with both a run-rate and a seasonal forecast, computed without look-ahead."""
    return filter_scorable(
        get_mid_quarter_snapshots(feed, HistoryScope.EARLIER)
    ).filter(all_not_null("seasonal_forecast"))


def _mape(forecast: Column) -> Column:
    return F.avg(F.abs(relative_error(forecast, F.col("quarter_total"))))


def accuracy_by_series(feed: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Compute MAPE, bias and RMSE of the mid-quarter report for each series. MAPE and bias are fractions."""
    error = F.col("hybrid_forecast") - F.col("quarter_total")
    return (
        filter_scorable(get_mid_quarter_snapshots(feed, HistoryScope.ALL, weight))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("quarters"),
            _mape(F.col("hybrid_forecast")).alias("mape"),
            F.avg(forecast_error()).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def accuracy_by_day_of_quarter(
    feed: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Compute the MAPE of each forecast method by day of quarter, without look-ahead."""
    methods = ("simple", "seasonal", "hybrid")
    return (
        filter_scorable(compute_daily_forecasts(feed, HistoryScope.EARLIER, weight))
        .filter(all_not_null("seasonal_forecast"))
        .groupBy(F.col("day_of_quarter").cast("int").alias("day_of_quarter"))
        .agg(
            F.count("*").alias("forecasts"),
            *(
                _mape(F.col(f"{method}_forecast")).alias(f"{method}_mape")
                for method in methods
            ),
        )
    )


def compute_convergence_days(
    feed: DataFrame, tolerance: float = 0.05, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Find the date from which each scorable quarter's hybrid forecast stayed within ``tolerance`` of its total.

    Forecasts are computed without look-ahead. ``settled_days`` counts the days from that date through quarter end.
    If the last day's forecast is out of tolerance, it is 0 and the date is null.
    """
    is_out_of_tolerance = F.isnull("hybrid_forecast") | (
        F.abs(forecast_error()) > tolerance
    )
    day_after_last_breach = F.date_add(
        F.max(F.when(is_out_of_tolerance, F.col("periodend"))), 1
    )
    convergence_date = F.coalesce(day_after_last_breach, "quarter_start")
    quarter_end = dates.quarter_end("quarter_start")
    return (
        filter_scorable(compute_daily_forecasts(feed, HistoryScope.EARLIER, weight))
        .groupBy(*SERIES_QUARTER_KEYS)
        .agg(
            F.when(convergence_date <= quarter_end, convergence_date).alias(
                "settled_from"
            ),
            (F.datediff(quarter_end, convergence_date) + 1).alias("settled_days"),
        )
    )


def blend_weight_sweep(feed: DataFrame, step_pct: int = 10) -> DataFrame:
    """Compute the mid-quarter MAPE of each index name at blend weights from 0 to 100 percent."""
    forecast = blend_forecasts(
        F.col("simple_forecast"), F.col("seasonal_forecast"), F.col("weight_pct") / 100
    )
    return (
        get_blendable_snapshots(feed)
        .withColumn(
            "weight_pct", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step_pct)))
        )
        .groupBy("indexname", "weight_pct")
        .agg(F.count("*").alias("forecasts"), _mape(forecast).alias("mape"))
    )


def get_largest_forecast_errors(
    feed: DataFrame, top_n: int = 20, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Return the ``top_n`` mid-quarter forecasts with the largest absolute relative error in each quarter.

    Spark applies the limit within each task before the shuffle.
    """
    error_window = Window.partitionBy("quarter_start").orderBy(
        F.abs("forecast_error").desc(), *SERIES_KEYS
    )
    return (
        filter_scorable(get_mid_quarter_snapshots(feed, HistoryScope.ALL, weight))
        .filter(all_not_null("quarter_to_date_value"))
        .withColumn("forecast_error", F.round(forecast_error(), ERROR_DECIMALS))
        .withColumn("miss_rank", F.row_number().over(error_window))
        .filter(F.col("miss_rank") <= top_n)
        .select(
            "quarter_start",
            "miss_rank",
            *SERIES_KEYS,
            "hybrid_forecast",
            "quarter_total",
            "forecast_error",
        )
    )


def roll_up_by_index(feed: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Sum mid-quarter forecasts and actual totals across companies, per index name and quarter."""
    return (
        get_mid_quarter_snapshots(feed, HistoryScope.ALL, weight)
        .filter(all_not_null("quarter_to_date_value"))
        .groupBy("indexname", "quarter_start")
        .agg(
            F.count("*").alias("tickers"),
            F.sum("hybrid_forecast").alias("forecast_sum"),
            F.sum("quarter_total").alias("actual_sum"),
        )
        .withColumn("forecast_ratio", F.try_divide("forecast_sum", "actual_sum"))
    )


def seasonal_stability(feed: DataFrame) -> DataFrame:
    """Measure year-to-year variation in the first two months' share of a quarter, per series and quarter of year."""
    first_two_months_total = F.sum(
        F.when(dates.in_third_month("periodend"), 0.0).otherwise(F.col("value"))
    )
    share = F.try_divide("early_total", "feed_total")
    return (
        summarise_quarters(
            get_latest_days(feed), first_two_months_total.alias("early_total")
        )
        .filter(F.col("is_complete") & (F.col("feed_total") > 0))
        .groupBy(*SERIES_KEYS, F.quarter("quarter_start").alias("quarter_of_year"))
        .agg(
            F.count("*").alias("years"),
            F.avg(share).alias("mean_share"),
            F.min(share).alias("min_share"),
            F.max(share).alias("max_share"),
            F.stddev_samp(share).alias("stddev_share"),
        )
        .filter(F.col("years") >= 2)
    )


def even_spread_error(feed: DataFrame) -> DataFrame:
    """Compute the relative error of spreading a week, month or quarter evenly over its days, per index name."""
    periods = [
        F.struct(
            F.lit(duration).alias("duration"),
            dates.period_start("periodend", duration).alias("start"),
            dates.next_period_start("periodend", duration).alias("next_start"),
        )
        for duration in SPREAD_DURATIONS
    ]
    abs_error_sum = F.aggregate(
        "days", F.lit(0.0), lambda acc, value: acc + F.abs(value - F.col("mean"))
    )
    return (
        get_latest_days(feed)
        .select(*SERIES_KEYS, "value", F.inline(F.array(*periods)))
        .groupBy(*SERIES_KEYS, "duration", "start", "next_start")
        .agg(
            F.collect_list("value").alias("days"),
            F.avg("value").alias("mean"),
            F.sum(F.abs("value")).alias("volume"),
        )
        .filter(F.size("days") == F.datediff("next_start", "start"))
        .groupBy("indexname", "duration")
        .agg(
            F.count("*").alias("periods"),
            F.try_divide(F.sum(abs_error_sum), F.sum("volume")).alias("relative_error"),
        )
    )
