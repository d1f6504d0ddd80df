"""Blend weights fitted on past quarters, as an alternative to a single fixed weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.columns import clamp
from quartercast.functions.forecasts import DEFAULT_WEIGHT, relative_error
from quartercast.operators.backtest import get_blendable_snapshots
from quartercast.operators.partitioning import join_by_series
from quartercast.operators.progress import (
    HistoryScope,
    compute_daily_forecasts,
    get_mid_quarter_snapshots,
    with_forecasts,
)
from quartercast.operators.skew import WindowColumns, with_window_columns
from quartercast.schemas import SERIES_KEYS, SERIES_QUARTER_KEYS
from quartercast.sources.scratch import materialize

MIN_EXAMPLES = 4

# If the two forecasts never differ by more than this, the weight cannot be estimated from the data.
MIN_DISAGREEMENT = 0.001


def fit_series_weights(feed_df: DataFrame) -> DataFrame:
    """Fit a least-squares blend weight per series on complete quarters, using the default if data is insufficient."""
    seasonal_forecast = F.when(
        F.col("is_snapshot") & F.col("is_complete"), F.col("seasonal_forecast")
    )
    forecast_diff = F.col("simple_forecast") - seasonal_forecast
    residual = F.col("quarter_total") - seasonal_forecast
    can_fit = (F.count(forecast_diff) >= MIN_EXAMPLES) & (
        F.max(F.abs(forecast_diff)) > MIN_DISAGREEMENT
    )
    fitted_weight = clamp(
        F.try_divide(
            F.sum(forecast_diff * residual), F.sum(forecast_diff * forecast_diff)
        ),
        0.0,
        1.0,
    )
    return (
        compute_daily_forecasts(feed_df, HistoryScope.EARLIER)
        .filter("is_snapshot or is_latest")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count(forecast_diff).alias("examples"),
            F.when(can_fit, fitted_weight).otherwise(DEFAULT_WEIGHT).alias("weight"),
        )
    )


def forecast_with_weights(feed_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute blended mid-quarter forecasts using each series' stored weight, or the default if it has none."""
    weighted_df = join_by_series(
        get_mid_quarter_snapshots(feed_df, HistoryScope.EARLIER), weights_df, "left"
    ).fillna({"weight": DEFAULT_WEIGHT})
    return with_forecasts(weighted_df, F.col("weight")).select(
        *SERIES_QUARTER_KEYS,
        F.col("periodend").alias("as_of_date"),
        "weight",
        "hybrid_forecast",
        "quarter_total"
    )


def fit_company_weights(feed_df: DataFrame) -> DataFrame:
    """Find the exact blend weight that minimises mid-quarter MAPE across all series of each company.

    On [0, 1], a snapshot's error is ``floor + slope * |weight - best_weight|``, where ``best_weight`` is its own
    optimum. The total error is minimised at one of these optima, and cumulative sums in weight order evaluate each.
    """
    total = F.col("quarter_total")
    seasonal_error = relative_error(F.col("seasonal_forecast"), total)
    error_slope = F.try_divide(
        F.col("simple_forecast") - F.col("seasonal_forecast"), total
    )
    best_weight = F.coalesce(
        clamp(F.try_divide(-seasonal_error, error_slope), 0.0, 1.0),
        F.lit(DEFAULT_WEIGHT),
    )
    loss_terms_df = get_blendable_snapshots(feed_df).select(
        "ticker",
        best_weight.alias("weight"),
        F.abs(error_slope).alias("slope"),
        F.abs(seasonal_error + best_weight * error_slope).alias("floor"),
    )

    weight, slope = F.col("weight"), F.col("slope")
    window_sums = WindowColumns(
        ["ticker"],
        ["weight", "slope", "floor"],
        running={"slopes_below": slope, "moments_below": slope * weight},
        overall={"slopes": F.sum(slope), "moments": F.sum(slope * weight)},
    )
    excess_loss = weight * (2 * F.col("slopes_below") - F.col("slopes")) - (
        2 * F.col("moments_below") - F.col("moments")
    )
    min_loss = F.sum("floor") + F.greatest(F.min(excess_loss), F.lit(0.0))
    return (
        with_window_columns(materialize(loss_terms_df), window_sums)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("forecasts"),
            F.min_by(weight, F.struct(excess_loss, weight)).alias("weight"),
            (min_loss / F.count("*")).alias("mape"),
        )
        .filter(F.col("forecasts") >= MIN_EXAMPLES)
    )
