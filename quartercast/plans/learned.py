"""Forecasts and clusters from models trained on the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.jobs import learning
from quartercast.models import blend_weights, shocks
from quartercast.schemas import SERIES_QUARTER_KEYS
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import read_table

HOLDOUT_FROM = date(2024, 1, 1)


def _score_holdout(
    spark: SparkSession, tables: str, holdout_from: date, *columns: str
) -> DataFrame:
    feed_df = read_table(spark, tables, "day_feed")
    scores_df = learning.train_quarter_model(
        feed_df, create_scratch_folder(spark, "model"), holdout_from
    )
    return scores_df.select(*SERIES_QUARTER_KEYS, "as_of_date", *columns)


def learned_quarter_forecast(
    spark: SparkSession, tables: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict quarter totals at mid-quarter with a single model trained across all series."""
    return _score_holdout(
        spark, tables, holdout_from, "simple_forecast", "predicted_total"
    )


def learned_forecast_interval(
    spark: SparkSession, tables: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Estimate an 80% prediction interval for the quarter total that widens with series volatility."""
    return _score_holdout(spark, tables, holdout_from, "lower_bound", "upper_bound")


def forecast_miss_risk(
    spark: SparkSession, tables: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Estimate the probability that each mid-quarter run-rate forecast is off by more than 10%."""
    return _score_holdout(
        spark, tables, holdout_from, "simple_forecast", "miss_probability"
    )


def learned_blend_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a blend weight for each series from its past quarters."""
    return learning.learn_series_weights(
        read_table(spark, tables, "day_feed"), create_scratch_folder(spark, "weights")
    )


def learned_weight_forecast(
    spark: SparkSession, tables: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Compute mid-quarter forecasts for holdout quarters using per-series blend weights fitted on earlier data."""
    feed_df = read_table(spark, tables, "day_feed")
    train_df = feed_df.filter(F.col("periodend") < holdout_from)
    weights_df = learning.learn_series_weights(
        train_df, create_scratch_folder(spark, "weights")
    )
    return blend_weights.forecast_with_weights(feed_df, weights_df).filter(
        F.col("quarter_start") >= holdout_from
    )


def robust_blend_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the blend weight that minimizes mid-quarter MAPE for each company."""
    return blend_weights.fit_company_weights(read_table(spark, tables, "day_feed"))


def shock_adjusted_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mid-quarter forecasts that discount transient shocks and carry persistent level shifts forward."""
    return shocks.shock_adjusted_forecast(read_table(spark, tables, "day_feed"))


def weekday_weighted_expansion(spark: SparkSession, tables: str) -> DataFrame:
    """Expand periods to daily rows using weekday weights learned from daily series of the same index name."""
    period_df = read_table(spark, tables, "period_feed")
    daily_df = read_table(spark, tables, "day_feed")
    return learning.expand_with_weekday_weights(
        period_df, daily_df, create_scratch_folder(spark, "weekdays")
    )


def seasonal_shape_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster series by intra-quarter seasonality to find those that could share a seasonal curve."""
    return learning.cluster_series(
        read_table(spark, tables, "day_feed"), create_scratch_folder(spark, "shapes")
    )


def remaining_days_forecast(
    spark: SparkSession, tables: str, as_of: date = date(2024, 9, 1)
) -> DataFrame:
    """Forecast every remaining day of the quarter from each series' level, weekday and quarter patterns."""
    feed_df = read_table(spark, tables, "day_feed")
    return learning.forecast_remaining_days(
        feed_df, create_scratch_folder(spark, "remaining"), as_of
    )
