"""Compare the daily feed and its forecasts with the official quarterly totals reported by companies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import (
    DEFAULT_WEIGHT,
    MATCH_TOLERANCE,
    match_status,
)
from quartercast.operators.day_series import cumulative_window
from quartercast.operators.partitioning import join_by_series
from quartercast.operators.progress import (
    HistoryScope,
    get_mid_quarter_snapshots,
    summarise_quarters,
)
from quartercast.operators.versions import get_latest_days, get_latest_versions
from quartercast.schemas import SERIES_KEYS, SERIES_DAY_KEYS

_QUARTER_KEYS = (*SERIES_KEYS, "quarter_end")
_OFFICIAL_VERSION_COLUMNS = ("published_at", "official_value")


def get_latest_official_totals(official_df: DataFrame) -> DataFrame:
    """Return the latest published total for each series and quarter."""
    valid_df = official_df.filter(all_not_null(*_QUARTER_KEYS, "official_value"))
    return get_latest_versions(valid_df, _QUARTER_KEYS, _OFFICIAL_VERSION_COLUMNS).drop(
        "published_at"
    )


def _join_quarterly_value(
    df: DataFrame, quarterly_df: DataFrame, column_name: str
) -> DataFrame:
    """Left join ``column_name`` from a table with one row per series and quarter.

    The values are joined as one map per series, so ``df`` keeps its partitioning by series without another shuffle.
    """
    quarter_map = F.map_from_entries(
        F.collect_list(F.struct("quarter_end", column_name))
    )
    joined_df = join_by_series(
        df,
        quarterly_df.groupBy(*SERIES_KEYS).agg(quarter_map.alias("_figures")),
        "left",
    )
    return joined_df.withColumn(
        column_name, F.try_element_at("_figures", "quarter_end")
    ).drop("_figures")


def reconcile_with_official(
    feed: DataFrame, official_df: DataFrame, tolerance: float = MATCH_TOLERANCE
) -> DataFrame:
    """Compare the feed total with the official total for every quarter present in either input."""
    status = (
        F.when(F.isnull("official_value"), "no_official")
        .when(F.isnull("feed_days"), "no_feed")
        .otherwise(
            match_status(F.col("feed_total"), F.col("official_value"), tolerance)
        )
    )
    joined_df = summarise_quarters(get_latest_days(feed)).join(
        get_latest_official_totals(official_df), list(_QUARTER_KEYS), "full"
    )
    return joined_df.select(
        *_QUARTER_KEYS,
        F.coalesce("feed_days", F.lit(0)).alias("feed_days"),
        "feed_total",
        "official_value",
        status.alias("status"),
    )


def benchmark_days(feed: DataFrame, official_df: DataFrame) -> DataFrame:
    """Rescale daily values to sum to the official total in each fully covered quarter with positive totals."""
    daily_df = get_latest_days(feed).withColumn(
        "quarter_end", dates.quarter_end("periodend")
    )
    quarter_window = Window.partitionBy(*_QUARTER_KEYS)
    feed_total = F.sum("value").over(quarter_window)
    official_total = F.col("official_value")
    is_covered = F.count("*").over(quarter_window) == dates.days_in_quarter("periodend")
    factor = F.when(
        is_covered & (feed_total > 0) & (official_total > 0),
        F.try_divide(official_total, feed_total),
    ).otherwise(1.0)
    return (
        _join_quarterly_value(
            daily_df, get_latest_official_totals(official_df), "official_value"
        )
        .withColumn("factor", factor)
        .select(
            *SERIES_DAY_KEYS,
            "factor",
            (F.col("value") * F.col("factor")).alias("value"),
        )
        .withColumn("cumulativevalue", F.sum("value").over(cumulative_window()))
    )


def calibrate_to_official(feed: DataFrame, official_df: DataFrame) -> DataFrame:
    """Predict each complete quarter's official total using a least-squares factor fitted on earlier quarters."""
    history_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("quarter_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    feed_total = F.col("feed_total")
    official_total = F.col("official_value")
    fitted_factor = F.try_divide(
        F.sum(feed_total * official_total).over(history_window),
        F.sum(F.when(official_total.isNotNull(), feed_total * feed_total)).over(
            history_window
        ),
    )
    return (
        summarise_quarters(get_latest_days(feed))
        .filter("is_complete")
        .join(get_latest_official_totals(official_df), list(_QUARTER_KEYS), "left")
        .select(
            *_QUARTER_KEYS,
            feed_total,
            F.count(official_total).over(history_window).alias("examples"),
            F.coalesce(fitted_factor, F.lit(1.0)).alias("factor"),
        )
        .withColumn("predicted_official", F.col("factor") * feed_total)
    )


def forecast_vs_official(
    feed: DataFrame, official_df: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Compare each mid-quarter forecast, made without look-ahead, with the first published official total."""
    first_releases = (
        official_df.filter(all_not_null(*_QUARTER_KEYS, *_OFFICIAL_VERSION_COLUMNS))
        .groupBy(*_QUARTER_KEYS)
        .agg(F.min(F.struct(*_OFFICIAL_VERSION_COLUMNS)).alias("first"))
    )
    forecast = F.col("hybrid_forecast")
    surprise_ratio = F.col("first.official_value") / F.when(forecast > 0, forecast)
    return _join_quarterly_value(
        get_mid_quarter_snapshots(feed, HistoryScope.EARLIER, weight),
        first_releases,
        "first",
    ).select(
        *_QUARTER_KEYS,
        forecast,
        "first.official_value",
        "first.published_at",
        surprise_ratio.alias("surprise_ratio"),
    )
