"""Mid-quarter feature engineering for the quarter model.

A quarter's features use only its data up to and including the snapshot, and the series' earlier quarters.
``total``, ``outcome`` and ``is_scored`` are labels and use data through the end of the quarter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import array_median, clamp, all_not_null
from quartercast.operators.progress import summarise_quarters
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS, SERIES_QUARTER_KEYS

# Values above this multiple of the quarter's median magnitude are treated as unit errors and replaced in level estimates.
OUTLIER_FACTOR = 10

# Ratios are clamped to within this factor of 1, so that series with bad data cannot dominate a fit.
RATIO_LIMIT = 5.0


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the logarithm of the clamped ratio, or 0 where the ratio is undefined."""
    ratio = F.coalesce(F.try_divide(numerator, denominator), F.lit(1.0))
    return F.log(F.least(F.greatest(ratio, F.lit(1 / RATIO_LIMIT)), F.lit(RATIO_LIMIT)))


def _compute_quarter_levels(feed_df: DataFrame) -> DataFrame:
    """Compute the snapshot and mean daily values for periods before and after it, per series and quarter."""
    day = F.col("periodend")
    value = F.col("value")
    snapshot_date = F.col("snapshot")
    days_before = F.datediff(dates.mid_quarter("quarter_start"), day)
    quarter_window = Window.partitionBy(*SERIES_QUARTER_KEYS)
    median_magnitude = F.median(F.when(days_before > 0, F.abs(value))).over(
        quarter_window
    )
    daily_df = (
        get_latest_days(feed_df)
        .withColumn("quarter_start", dates.quarter_start(day))
        .withColumns(
            {
                "days_before": days_before,
                "snapshot": F.min(F.when(days_before <= 0, day)).over(quarter_window),
                "ordinary": F.when(
                    F.abs(value) > OUTLIER_FACTOR * median_magnitude, median_magnitude
                ).otherwise(value),
            }
        )
    )

    def value_in_lookback(min_days: int, max_days: int) -> Column:
        return F.when(
            F.col("days_before").between(min_days, max_days), F.col("ordinary")
        )

    observed_value = F.when(day <= snapshot_date, value)
    pre_snapshot_value = value_in_lookback(1, 62)
    days_left = F.datediff(dates.quarter_end("quarter_start"), F.min(snapshot_date))
    return summarise_quarters(
        daily_df,
        F.min(snapshot_date).alias("as_of_date"),
        days_left.alias("days_left"),
        F.sum(observed_value).alias("to_date"),
        (F.avg(observed_value) * dates.days_in_quarter("quarter_start")).alias(
            "simple_forecast"
        ),
        (
            F.count(observed_value) / (F.datediff(F.min(snapshot_date), F.min(day)) + 1)
        ).alias("coverage"),
        F.avg(pre_snapshot_value).alias("level"),
        F.avg(value_in_lookback(1, 14)).alias("fortnight"),
        F.avg(value_in_lookback(1, 28)).alias("second_month"),
        F.avg(value_in_lookback(29, 56)).alias("first_month"),
        F.stddev(pre_snapshot_value).alias("scatter"),
        F.try_divide(
            F.sum(F.when(day > snapshot_date, F.col("ordinary"))), days_left
        ).alias("rest"),
    ).filter(all_not_null("as_of_date"))


def build_snapshot_features(feed_df: DataFrame) -> DataFrame:
    """Build one row of features and labels per snapshot (a series' first day in the third month of a quarter).

    The main features are four forecasts, as log ratios to the run rate. They extrapolate the quarter-to-date or
    trailing two-week level, using the median ratio from all prior quarters or from the same quarter of prior years.
    """
    history_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seasonal_window = history_window.partitionBy(
        *SERIES_KEYS, F.quarter("quarter_start")
    )
    remaining_mean = F.when(F.col("is_complete"), F.col("rest"))
    ratios = {
        f"{base_col}_{scope}": array_median(
            F.collect_list(F.try_divide(remaining_mean, base_col)).over(window)
        )
        for base_col in ("level", "fortnight")
        for scope, window in (
            ("earlier", history_window),
            ("matching", seasonal_window),
        )
    }

    def forecast_log_ratio(base_col: str, *scopes: str) -> Column:
        ratio = F.coalesce(*(f"{base_col}_{scope}" for scope in scopes), "coverage")
        return log_ratio(
            F.col("to_date") + F.col("days_left") * F.col(base_col) * ratio,
            "simple_forecast",
        )

    is_scored = (
        F.col("is_complete")
        & (F.col("feed_total") > 0)
        & (F.col("simple_forecast") > 0)
    )
    features_df = (
        _compute_quarter_levels(feed_df)
        .withColumns(ratios)
        .select(
            *SERIES_QUARTER_KEYS,
            "as_of_date",
            "simple_forecast",
            F.col("feed_total").alias("total"),
            is_scored.alias("is_scored"),
            log_ratio("feed_total", "simple_forecast").alias("outcome"),
            forecast_log_ratio("level", "earlier").alias("by_level"),
            forecast_log_ratio("fortnight", "earlier").alias("by_fortnight"),
            forecast_log_ratio("level", "matching", "earlier").alias("by_level_yearly"),
            forecast_log_ratio("fortnight", "matching", "earlier").alias(
                "by_fortnight_yearly"
            ),
            F.isnull("level_earlier").cast("double").alias("no_history"),
            F.isnull("level_matching").cast("double").alias("first_year"),
            log_ratio("second_month", "first_month").alias("trend"),
            clamp(
                F.coalesce(F.abs(F.try_divide("scatter", "level")), F.lit(1.0)),
                0.01,
                5.0,
            ).alias("noise"),
        )
    )
    abs_error = F.when(
        F.col("is_scored"), F.abs(F.col("outcome") - F.col("by_level_yearly"))
    )
    return features_df.withColumn(
        "past_error", array_median(F.collect_list(abs_error).over(history_window))
    )
