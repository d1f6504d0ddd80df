"""Forecast variants that address limitations of the standard report: look-ahead, gaps, short history, fiscal years."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.operators.day_series import cumulative_window
from quartercast.operators.partitioning import (
    repartition_by_keys,
    expand_lookup_to_series,
    presort_by_key_and_date,
)
from quartercast.operators.progress import (
    HistoryScope,
    compute_daily_forecasts,
    compute_quarter_progress,
    select_daily_values,
    get_mid_quarter_snapshots,
    with_calendar_quarter,
    with_seasonal_curve,
    with_forecasts,
    with_quarter_to_date,
)
from quartercast.operators.skew import AddColumns, skew_aware_join, apply_per_group
from quartercast.operators.versions import (
    VALUE_VERSION_COLUMNS,
    day_rows,
    is_latest_version,
    get_latest_by_series,
    get_latest_days,
)
from quartercast.schemas import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_QUARTER_KEYS
from quartercast.sources.scratch import materialize

FISCAL_DURATION = "Custom Quarter"


def matching_quarter_forecast(
    feed: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Forecast at mid-quarter with seasonality from the same quarter of earlier years, or the run rate in year one."""
    return get_mid_quarter_snapshots(feed, HistoryScope.MATCHING, weight).select(
        *SERIES_QUARTER_KEYS,
        F.col("periodend").alias("as_of_date"),
        "history_quarters",
        "simple_forecast",
        "hybrid_forecast",
        "quarter_total",
    )


def current_quarter_nowcast(
    feed: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Return each series' forecast as of its latest row, with seasonality from earlier quarters."""
    nowcast = F.struct(
        "quarter_start",
        F.col("periodend").alias("as_of_date"),
        "quarter_to_date_value",
        "simple_forecast",
        "seasonal_forecast",
        "hybrid_forecast",
    )
    latest_per_quarter = compute_daily_forecasts(
        feed, HistoryScope.EARLIER, weight
    ).filter("is_latest")
    return (
        latest_per_quarter.groupBy(*SERIES_KEYS)
        .agg(F.max(nowcast).alias("latest"))
        .select(*SERIES_KEYS, "latest.*")
    )


def calendar_day_forecast(feed: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Compute daily forecasts aligned by calendar day of quarter, so gaps and duplicates don't shift the curve."""
    progress = with_quarter_to_date(
        with_calendar_quarter(get_latest_days(feed)), ["periodend"]
    )
    aligned = progress.withColumn(
        "day_of_quarter", dates.calendar_day_of_quarter("periodend")
    )
    return with_forecasts(
        with_seasonal_curve(aligned, HistoryScope.ALL), weight
    ).select(
        *SERIES_DAY_KEYS,
        "day_of_quarter",
        "quarter_to_date_value",
        "avg_cum_prop",
        "simple_forecast",
        "hybrid_forecast",
    )


def as_released_forecast(feed: DataFrame) -> DataFrame:
    """Compare the mid-quarter run-rate forecast from point-in-time data with the one from the latest versions."""
    cutoff = dates.midnight_utc(dates.mid_quarter(dates.quarter_start("periodend")))
    releases = day_rows(feed, "value").withColumn(
        "was_known", F.col("releaseddate") < cutoff
    )
    days = get_latest_by_series(
        releases, (*SERIES_DAY_KEYS, "was_known"), VALUE_VERSION_COLUMNS
    ).withColumns(
        {
            "known": F.when(F.col("was_known"), F.col("value")),
            "final": F.when(
                is_latest_version(SERIES_KEYS, VALUE_VERSION_COLUMNS), F.col("value")
            ),
        }
    )
    in_first_two_months = ~dates.in_third_month("periodend")
    known_value = F.when(in_first_two_months, F.col("known"))
    final_value = F.when(in_first_two_months, F.col("final"))
    days_in_quarter = dates.days_in_quarter("quarter_start")
    return (
        days.withColumn("quarter_start", dates.quarter_start("periodend"))
        .groupBy(*SERIES_QUARTER_KEYS)
        .agg(
            F.count(known_value).alias("known_days"),
            (F.avg(known_value) * days_in_quarter).alias("known_forecast"),
            (F.avg(final_value) * days_in_quarter).alias("hindsight_forecast"),
            F.sum("final").alias("quarter_total"),
        )
        .filter(all_not_null("hindsight_forecast"))
    )


def fiscal_quarter_forecast(
    feed: DataFrame, period_feed: DataFrame, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Mid-quarter forecast on each company's own quarters, which run between its Custom Quarter period ends.

    A company's borders are copied to each of its series and looked up there. That needs no range join, and
    the days of a large company stay spread by series.
    """
    fiscal_calendars = (
        period_feed.filter(
            (F.col("duration") == FISCAL_DURATION) & all_not_null("ticker", "periodend")
        )
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_set("periodend")).alias("borders"))
    )
    days = select_daily_values(feed)

    def compute_fiscal_progress(df: DataFrame, add_columns: AddColumns) -> DataFrame:
        day = F.col("periodend")
        next_boundary_index = F.col("passed")
        next_day = F.date_add(day, 1)
        insertion_index = (
            F.array_position(
                F.sort_array(F.array_append("borders", next_day)), next_day
            )
            - 1
        )
        fiscal_days = (
            df.filter(
                (day >= F.element_at("borders", 1))
                & (day < F.element_at("borders", -1))
            )
            .withColumn("passed", insertion_index.cast("int"))
            .select(
                *days.columns,
                F.get("borders", next_boundary_index - 1).alias("quarter_start"),
                F.date_sub(F.get("borders", next_boundary_index), 1).alias(
                    "quarter_end"
                ),
            )
        )
        return with_seasonal_curve(
            with_quarter_to_date(
                presort_by_key_and_date(fiscal_days), add_columns=add_columns
            ),
            HistoryScope.ALL,
        )

    progress = apply_per_group(
        days,
        SERIES_KEYS,
        compute_fiscal_progress,
        expand_lookup_to_series(fiscal_calendars, "ticker", days),
    )
    return with_forecasts(progress.filter("is_snapshot"), weight).select(
        *SERIES_QUARTER_KEYS,
        "quarter_end",
        F.col("periodend").alias("as_of_date"),
        "hybrid_forecast",
        "quarter_total",
    )


def pooled_curve_forecast(
    feed: DataFrame, weight: float = DEFAULT_WEIGHT, min_history_quarters: int = 4
) -> DataFrame:
    """Forecast at mid-quarter, falling back to the index name's pooled seasonal curve for series with short history.

    Pools are pre-aggregated per quarter before any sort, so a common index name doesn't cause skew.
    Each snapshot forms its own group in that aggregation, so the daily rows are scanned only once.
    """
    pool_keys = ["indexname", "day_of_quarter"]
    history_window = (
        Window.partitionBy(*pool_keys)
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pool_quarter_keys = [*pool_keys, "quarter_start"]
    snapshot_columns = (
        "ticker",
        "periodend",
        "days_in_quarter",
        "quarter_to_date_value",
        "history_quarters",
        "avg_cum_prop",
    )
    partial_sums = materialize(
        compute_quarter_progress(select_daily_values(feed), HistoryScope.EARLIER)
        .groupBy(
            *pool_quarter_keys,
            F.when(F.col("is_snapshot"), F.struct(*snapshot_columns)).alias("snapshot"),
        )
        .agg(
            F.sum("quarter_proportion").alias("shares"),
            F.count("quarter_proportion").alias("quarters"),
        )
    )
    sum_columns = ("shares", "quarters")
    row_count = partial_sums.count()
    totals = partial_sums.groupBy(*pool_quarter_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    share_sum, quarter_count = (
        F.sum(name).over(history_window) for name in sum_columns
    )
    curves = repartition_by_keys(totals, pool_keys, row_count).select(
        *pool_quarter_keys, F.try_divide(share_sum, quarter_count).alias("pooled")
    )
    # Force a sort-merge join: the sums compress so well that Spark would otherwise broadcast millions of curve rows.
    pooled_curves = repartition_by_keys(curves, pool_quarter_keys, row_count).hint(
        "merge"
    )
    snapshots = partial_sums.filter(all_not_null("snapshot")).select(
        *pool_quarter_keys, "snapshot.*"
    )
    has_enough_history = F.col("history_quarters") >= min_history_quarters
    snapshots_with_curve = skew_aware_join(
        snapshots, pooled_curves, pool_quarter_keys, "left"
    ).withColumns(
        {
            "curve_source": F.when(has_enough_history, "own")
            .when(all_not_null("pooled"), "pooled")
            .otherwise("none"),
            "avg_cum_prop": F.when(has_enough_history, F.col("avg_cum_prop")).otherwise(
                F.col("pooled")
            ),
        }
    )
    return with_forecasts(snapshots_with_curve, weight).select(
        *SERIES_QUARTER_KEYS,
        F.col("periodend").alias("as_of_date"),
        "curve_source",
        "avg_cum_prop",
        "hybrid_forecast",
    )


def smoothed_run_rate_forecast(feed: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute daily forecasts using each series' exponential moving average, across quarters, as the run rate.

    The recurrence is a running sum of values weighted by ``decay ** -position``. Those weights would overflow
    on a long series, so positions restart in blocks over which the decay reaches 1e-100, and each block
    starts from the closing level of the previous block.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}")
    decay = 1 - alpha
    block_size = math.ceil(-100 / math.log10(decay))
    position = F.col("position")
    offset_in_block = F.col("position") % block_size
    cumulative_decay = F.pow(F.lit(decay), offset_in_block + 1)
    weighted_value = F.col("value") * F.when(position == 0, 1.0).otherwise(alpha)
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("periodend")
    block_level = (
        F.sum(weighted_value / cumulative_decay).over(
            cumulative_window(position - offset_in_block)
        )
        * cumulative_decay
    )
    closing_level = F.last(
        F.when(offset_in_block == block_size - 1, F.col("within_block")),
        ignorenulls=True,
    )
    opening_level = F.coalesce(
        closing_level.over(series_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    quarter_to_date = F.sum("value").over(
        cumulative_window(dates.quarter_start("periodend"))
    )
    days_left = F.datediff(dates.quarter_end("periodend"), "periodend")
    return (
        get_latest_days(feed)
        .withColumn("position", F.row_number().over(series_window) - 1)
        .withColumn("within_block", block_level)
        .withColumn("level", F.col("within_block") + opening_level * cumulative_decay)
        .select(
            *SERIES_DAY_KEYS,
            "level",
            (quarter_to_date + F.col("level") * days_left).alias("smoothed_forecast"),
        )
    )
