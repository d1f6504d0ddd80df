"""Daily forecasts for the rest of a quarter, modelled as level * weekday factor * within-quarter shape.

Future days are appended to each series as rows with null values, so window functions fill in their factors and
the whole model needs one shuffle. Factors are medians, which are robust to shocks and unit errors.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import clamp, all_not_null
from quartercast.operators.partitioning import repartition_by_series, join_by_series
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS, SERIES_DAY_KEYS

RECENT_DAYS = 14


def _shrunk_median(ratio: Column, window: WindowSpec, doubt: float) -> Column:
    """Return the median of ``ratio`` over ``window``, shrunk toward 1 with a pseudo-count of ``doubt``."""
    count = F.count(ratio).over(window)
    return (F.coalesce(F.median(ratio).over(window), F.lit(1.0)) * count + doubt) / (
        count + doubt
    )


def predict_remaining_days(feed_df: DataFrame, as_of: date) -> DataFrame:
    """Predict each day after ``as_of`` in its quarter, for the series that already have data in that quarter."""
    as_of_col = F.lit(as_of)
    day = F.col("periodend")
    value = F.col("value")
    quarter_start = dates.quarter_start(day)

    # Scale every quarter using the same range of days that has elapsed in the current one, to keep them comparable.
    quarter_window = Window.partitionBy(*SERIES_KEYS, "quarter_start")
    in_elapsed_range = dates.calendar_day_of_quarter(
        day
    ) <= dates.calendar_day_of_quarter(as_of_col)
    elapsed_magnitude = F.when(in_elapsed_range, F.abs(value))
    is_latest = (day == F.max(day).over(quarter_window)) & (
        quarter_start == dates.quarter_start(as_of_col)
    )
    history_df = (
        get_latest_days(feed_df.filter(day <= as_of_col))
        .withColumn("quarter_start", quarter_start)
        .withColumns(
            {
                "scale": F.median(elapsed_magnitude).over(quarter_window),
                "run_rate": F.avg(value).over(quarter_window),
                "is_newest": is_latest,
            }
        )
    )

    days_left = F.datediff(dates.quarter_end(as_of_col), as_of_col)
    is_future = F.col("ahead") > 0
    extended_df = history_df.withColumn(
        "ahead",
        F.explode(
            F.sequence(F.lit(0), F.when(F.col("is_newest"), days_left).otherwise(0))
        ),
    ).select(
        *SERIES_KEYS,
        F.when(is_future, F.date_add(as_of_col, "ahead"))
        .otherwise(day)
        .alias("periodend"),
        F.when(~is_future, F.try_divide(value, "scale")).alias("relative"),
        "scale",
        "run_rate",
    )

    scaled_value = F.col("relative")
    weekday_factor = F.col("weekday")
    shape_factor = F.col("shape")
    weekday_window = Window.partitionBy(*SERIES_KEYS, F.weekday(day))
    quarter_position_window = Window.partitionBy(
        *SERIES_KEYS, F.month(day) % 3, F.dayofmonth(day)
    )
    is_recent = (F.datediff(as_of_col, day) < RECENT_DAYS) & (
        quarter_start == dates.quarter_start(as_of_col)
    )
    recent_level = F.when(
        is_recent, F.try_divide(scaled_value, weekday_factor * shape_factor)
    )
    level = clamp(
        _shrunk_median(recent_level, Window.partitionBy(*SERIES_KEYS), doubt=7),
        0.5,
        2.0,
    )
    median_shape = F.median(F.try_divide(scaled_value, weekday_factor)).over(
        quarter_position_window
    )
    return (
        extended_df.withColumn(
            "weekday", _shrunk_median(F.abs(scaled_value), weekday_window, doubt=1)
        )
        .withColumn("shape", median_shape)
        .withColumn(
            "expected",
            F.coalesce(F.col("scale") * shape_factor * level, F.col("run_rate")),
        )
        .filter(day > as_of_col)
        .select(
            *SERIES_DAY_KEYS,
            "run_rate",
            (F.col("expected") * weekday_factor).alias("predicted_value"),
        )
    )


def median_score(
    predictions_df: DataFrame, feed_df: DataFrame, as_of: date
) -> dict[str, float | None]:
    """Compute the median across series of the predictions' absolute error relative to that of the run rate.

    Actuals are joined as one map per series, covering at most a quarter, so each series is scored in one task.
    """
    day = F.col("periodend")
    actual_value = F.try_element_at("actual", "periodend")
    actuals_df = get_latest_days(
        feed_df.filter((day > F.lit(as_of)) & (day <= dates.quarter_end(F.lit(as_of))))
    )
    actual_maps_df = actuals_df.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct(day, "value"))).alias("actual")
    )
    partitioned_df = repartition_by_series(
        predictions_df, row_count=predictions_df.count()
    )
    error_ratio = F.try_divide(
        F.sum(F.abs(F.col("predicted_value") - actual_value)),
        F.sum(F.abs(F.col("run_rate") - actual_value)),
    )
    scores_df = (
        join_by_series(partitioned_df, actual_maps_df)
        .groupBy(*SERIES_KEYS)
        .agg(error_ratio.alias("score"))
    )
    summary_df = scores_df.filter(all_not_null("score")).agg(
        F.count("*").alias("scored_series"),
        F.percentile_approx("score", 0.5).alias("median_score"),
    )
    return summary_df.first().asDict()
