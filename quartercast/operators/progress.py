"""Quarter-to-date metrics, seasonal curves and forecasts for each series.

In this module, ``day_of_quarter`` is the row number within a series and quarter, so duplicate rows are
counted and missing days are not. The seasonal curve ``avg_cum_prop`` is the series' mean cumulative share
of the quarter total at that position.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import (
    DEFAULT_WEIGHT,
    blend_forecasts,
    run_rate_forecast,
    compute_seasonal_forecast,
)
from quartercast.operators.partitioning import (
    repartition_by_series,
    presort_by_key_and_date,
)
from quartercast.operators.skew import (
    AddColumns,
    WindowColumns,
    apply_per_group,
    plain_window,
)
from quartercast.operators.versions import day_rows
from quartercast.schemas import DAY, SERIES_KEYS, SERIES_DAY_KEYS, SERIES_QUARTER_KEYS

DATE_VALUE_ORDER = ("periodend", "value")


class HistoryScope(Enum):
    """The quarters used to estimate a series' seasonal curve."""

    ALL = "all quarters, the current and later ones too"
    EARLIER = "earlier quarters"
    MATCHING = "the same quarter of earlier years"

    def window(self) -> WindowSpec:
        """Return the seasonal curve window, which holds at most one row per quarter regardless of series size."""
        keys = [*SERIES_KEYS, "day_of_quarter"]
        if self is HistoryScope.ALL:
            return Window.partitionBy(*keys)
        if self is HistoryScope.MATCHING:
            keys.append(F.quarter("quarter_start"))
        return (
            Window.partitionBy(*keys)
            .orderBy("quarter_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def with_calendar_quarter(daily_df: DataFrame) -> DataFrame:
    """Add ``quarter_start`` and ``quarter_end`` for each row's calendar quarter."""
    return daily_df.withColumns(
        {
            "quarter_start": dates.quarter_start("periodend"),
            "quarter_end": dates.quarter_end("periodend"),
        }
    )


def with_quarter_to_date(
    daily_df: DataFrame,
    order_by: Sequence[str] = DATE_VALUE_ORDER,
    add_columns: AddColumns = plain_window,
) -> DataFrame:
    """Add the row number, running sum and cumulative share within each quarter, plus quarter-level metrics.

    ``is_snapshot`` flags the first row on or after the mid-quarter date, ``is_latest`` the quarter's last row,
    and ``is_complete`` quarters with rows on their first and last day. Rows with a null series key or date are
    still numbered, but belong to no valid quarter and so get a null total.
    """
    day = F.col("periodend")
    start = F.col("quarter_start")
    end = F.col("quarter_end")
    window_columns = WindowColumns(
        SERIES_QUARTER_KEYS,
        order_by,
        running={"day_of_quarter": F.lit(1), "quarter_to_date_value": F.col("value")},
        overall={
            "_sum": F.sum("value"),
            "_rows": F.count("*"),
            "_first": F.min(day),
            "_last": F.max(day),
        },
        previous={"_day_before": day},
    )
    total = F.when(all_not_null(*SERIES_QUARTER_KEYS), F.col("_sum"))
    mid_quarter = dates.mid_quarter(start)
    progress_df = add_columns(daily_df, window_columns).withColumns(
        {
            "days_in_quarter": F.datediff(end, start) + 1,
            "quarter_total": total,
            "quarter_proportion": F.try_divide("quarter_to_date_value", total),
            "is_snapshot": (day >= mid_quarter)
            & (F.coalesce("_day_before", start) < mid_quarter),
            "is_latest": F.col("day_of_quarter") == F.col("_rows"),
            "is_complete": (F.col("_first") == start) & (F.col("_last") == end),
        }
    )
    return progress_df.drop(*window_columns.overall, *window_columns.previous)


def with_seasonal_curve(
    progress_df: DataFrame, history_scope: HistoryScope
) -> DataFrame:
    """Add the seasonal curve and counts of the quarters with a row, and with a non-null share, at each position."""
    history_window = history_scope.window()
    return progress_df.withColumns(
        {
            "avg_cum_prop": F.avg("quarter_proportion").over(history_window),
            "num_quarters": F.when(
                all_not_null(*SERIES_KEYS),
                F.count("quarter_start").over(history_window),
            ),
            "history_quarters": F.count("quarter_proportion").over(history_window),
        }
    )


def with_forecasts(
    progress_df: DataFrame, weight: float | Column = DEFAULT_WEIGHT
) -> DataFrame:
    """Add the run-rate, seasonal and blended forecasts of the quarter total."""
    simple_forecast = run_rate_forecast(
        "quarter_to_date_value", "day_of_quarter", F.col("days_in_quarter")
    )
    seasonal_forecast = compute_seasonal_forecast(
        F.col("quarter_to_date_value"), F.col("avg_cum_prop")
    )
    return progress_df.withColumns(
        {
            "simple_forecast": simple_forecast,
            "seasonal_forecast": seasonal_forecast,
            "hybrid_forecast": blend_forecasts(
                simple_forecast, seasonal_forecast, weight
            ),
        }
    )


def compute_quarter_progress(
    daily_df: DataFrame,
    history_scope: HistoryScope,
    *,
    order: Sequence[str] = DATE_VALUE_ORDER,
    unique_days: bool = False
) -> DataFrame:
    """Compute quarter-to-date metrics and the seasonal curve for every row, using one shuffle by series and no join.

    Series skewed by duplicates or null keys are split across tasks. Pass ``unique_days`` to skip hot key
    detection if no series has duplicate dates, since none can then be skewed. Detection also sizes the
    shuffle, so only skip it if the input is small or already partitioned by series.
    """

    def compute_progress(df: DataFrame, add_columns: AddColumns) -> DataFrame:
        return with_seasonal_curve(
            with_quarter_to_date(with_calendar_quarter(df), order, add_columns),
            history_scope,
        )

    if unique_days:
        return compute_progress(repartition_by_series(daily_df), plain_window)
    return apply_per_group(
        daily_df,
        SERIES_KEYS,
        lambda df, add_columns: compute_progress(
            presort_by_key_and_date(df), add_columns
        ),
    )


def select_daily_values(feed: DataFrame) -> DataFrame:
    """Select the series keys, date and value of Day rows with non-null keys and date, keeping duplicates."""
    return day_rows(feed).select(*SERIES_DAY_KEYS, "value")


def compute_quarter_to_date(feed: DataFrame) -> DataFrame:
    """Return the quarter dates, running sum, total and share for every Day row with non-null keys and date."""
    return compute_quarter_progress(select_daily_values(feed), HistoryScope.ALL).select(
        *SERIES_DAY_KEYS,
        "quarter_start",
        "quarter_end",
        "days_in_quarter",
        F.col("day_of_quarter").cast("int"),
        "quarter_to_date_value",
        "quarter_total",
        "quarter_proportion",
        "is_snapshot",
    )


def compute_daily_forecasts(
    feed: DataFrame, history_scope: HistoryScope, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Compute quarter progress and all three forecasts for every Day row with non-null keys and date."""
    return with_forecasts(
        compute_quarter_progress(select_daily_values(feed), history_scope), weight
    )


def get_mid_quarter_snapshots(
    feed: DataFrame, history_scope: HistoryScope, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Return the mid-quarter row of ``compute_daily_forecasts`` for each series and quarter that has one."""
    return compute_daily_forecasts(feed, history_scope, weight).filter("is_snapshot")


def compute_seasonal_curve(feed: DataFrame) -> DataFrame:
    """Build a reusable table of each series' mean cumulative share of the quarter total at every position."""

    def compute_curve(df: DataFrame, add_columns: AddColumns) -> DataFrame:
        progress_df = with_quarter_to_date(
            with_calendar_quarter(presort_by_key_and_date(df)), add_columns=add_columns
        )
        return progress_df.groupBy(
            *SERIES_KEYS, F.col("day_of_quarter").cast("int").alias("day_of_quarter")
        ).agg(
            F.avg("quarter_proportion").alias("avg_cum_prop"),
            F.count("*").alias("num_quarters"),
        )

    return apply_per_group(select_daily_values(feed), SERIES_KEYS, compute_curve)


def compute_quarter_totals(feed: DataFrame) -> DataFrame:
    """Compute the total and date coverage for each series and calendar quarter.

    Dates are encoded in two 64-bit bitmaps, so a single aggregation gives an exact distinct count.
    """
    day_offset = F.datediff("periodend", "quarter_start")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), day_offset % 64)
    low_count, high_count = (
        F.bit_count(F.bit_or(F.when(in_range, day_bit).otherwise(0)))
        for in_range in (day_offset < 64, day_offset >= 64)
    )
    return (
        feed.filter((F.col("duration") == DAY) & all_not_null("periodend"))
        .withColumn("quarter_start", dates.quarter_start("periodend"))
        .groupBy(*SERIES_QUARTER_KEYS)
        .agg(
            dates.quarter_end("quarter_start").alias("quarter_end"),
            dates.days_in_quarter("quarter_start").alias("days_in_quarter"),
            F.count("*").alias("day_rows"),
            (low_count + high_count).cast("long").alias("days_present"),
            F.sum("value").alias("quarter_total"),
        )
    )


def summarise_quarters(daily_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate deduplicated daily rows by series and calendar quarter, including any extra ``aggregates``."""
    start = F.col("quarter_start")
    end = dates.quarter_end("quarter_start")
    return (
        daily_df.withColumn("quarter_start", dates.quarter_start("periodend"))
        .groupBy(*SERIES_QUARTER_KEYS)
        .agg(
            end.alias("quarter_end"),
            F.count("*").alias("feed_days"),
            F.sum("value").alias("feed_total"),
            ((F.min("periodend") == start) & (F.max("periodend") == end)).alias(
                "is_complete"
            ),
            *aggregates,
        )
    )
