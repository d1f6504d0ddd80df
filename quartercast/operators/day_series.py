"""Gap filling, rollups and comparisons for daily series. Each operator needs one shuffle by series."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.routines import simplify_line
from quartercast.operators.series_arrays import collect_series, apply_array_udf
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import INT, PERIOD_KEYS, SERIES_KEYS, SERIES_DAY_KEYS

ROLLUP_DURATIONS = ("Week", "Month", "Quarter", "Year")


def cumulative_window(*extra_keys) -> WindowSpec:
    """Return a date-ordered window through the current row, partitioned by series and any ``extra_keys``."""
    window = Window.partitionBy(*SERIES_KEYS, *extra_keys).orderBy("periodend")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_day_gaps(feed: DataFrame) -> DataFrame:
    """Return one row per series and calendar day, filling gaps by linear interpolation of the running total.

    Running totals are assumed never to reset, so a decrease across a gap is spread like any other change.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("periodend")
    opening_total = F.lag("cumulativevalue").over(series_window)
    gap_length = F.coalesce(
        F.datediff("periodend", F.lag("periodend").over(series_window)) - 1, F.lit(0)
    )
    days = get_latest_days(feed, ("value", "cumulativevalue")).withColumns(
        {"opening": opening_total, "missing": gap_length}
    )

    missing_days = F.col("missing")
    day_offset = F.col("k")
    daily_share = F.col("share")
    gap_total = F.round(F.col("cumulativevalue") - F.col("value") - F.col("opening"), 4)
    is_filled = day_offset <= missing_days
    return (
        days.withColumn("share", F.when(missing_days > 0, gap_total / missing_days))
        .withColumn("k", F.explode(F.sequence(F.lit(1), missing_days + 1)))
        .select(
            *SERIES_KEYS,
            F.date_add("periodend", day_offset - missing_days - 1).alias("periodend"),
            F.when(is_filled, daily_share).otherwise(F.col("value")).alias("value"),
            F.when(is_filled, F.col("opening") + day_offset * daily_share)
            .otherwise(F.col("cumulativevalue"))
            .alias("cumulativevalue"),
            is_filled.alias("is_filled"),
        )
    )


def roll_up_to_periods(feed: DataFrame) -> DataFrame:
    """Aggregate daily rows into a period feed, reversing the daily conversion. ``periodend`` is exclusive."""
    periods = [
        F.struct(
            F.lit(duration).alias("duration"),
            dates.next_period_start("periodend", duration).alias("periodend"),
        )
        for duration in ROLLUP_DURATIONS
    ]
    return (
        get_latest_days(feed)
        .select(*SERIES_KEYS, "value", F.inline(F.array(*periods)))
        .groupBy(*PERIOD_KEYS)
        .agg(F.sum("value").alias("value"))
        .withColumn(
            "cumulativevalue", F.sum("value").over(cumulative_window("duration"))
        )
    )


def year_over_year(feed: DataFrame) -> DataFrame:
    """Compare each day's quarter-to-date value with the same date a year earlier, even if that date has no row.

    To avoid an as-of join, each row is duplicated into the next year's quarter as a prior-year entry,
    and one window ordered by month and day computes both sums.
    """
    is_current_year = F.col("years_on") == 0
    quarter_to_date_window = (
        Window.partitionBy(
            *SERIES_KEYS,
            F.year("periodend") + F.col("years_on"),
            F.quarter("periodend"),
        )
        .orderBy(F.month("periodend") * 100 + F.dayofmonth("periodend"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current = F.col("quarter_to_date_value")
    prior = F.col("prior_year_value")
    return (
        get_latest_days(feed)
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "quarter_to_date_value": F.sum(
                    F.when(is_current_year, F.col("value"))
                ).over(quarter_to_date_window),
                "prior_year_value": F.sum(
                    F.when(~is_current_year, F.col("value"))
                ).over(quarter_to_date_window),
            }
        )
        .filter(is_current_year)
        .select(
            *SERIES_DAY_KEYS,
            current,
            prior,
            (current / F.when(prior > 0, prior)).alias("ratio"),
        )
    )


def shock_days(
    feed: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return outlier days whose value is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the lower median of the same weekday over the previous ``lookback_weeks`` weeks.
    """
    weekday_window = (
        Window.partitionBy(*SERIES_KEYS, F.weekday("periodend"))
        .orderBy(F.unix_date("periodend"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    value = F.col("value")
    baseline = F.col("baseline")
    lower_median = F.get(
        F.sort_array("earlier"), ((F.size("earlier") - 1) / 2).cast("int")
    )
    direction = F.when(value > baseline * factor, "up").when(
        value < baseline / factor, "down"
    )
    return (
        get_latest_days(feed)
        .withColumn("earlier", F.collect_list("value").over(weekday_window))
        .filter(F.size("earlier") >= min_weeks)
        .select(*SERIES_DAY_KEYS, value, lower_median.alias("baseline"))
        .withColumn("direction", F.when(baseline > 0, direction))
        .filter(all_not_null("direction"))
    )


def downsample_cumulative_series(
    feed: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Downsample each cumulative series for charting, keeping the error within ``tolerance`` times its range."""
    points = get_latest_days(feed, ("cumulativevalue",)).select(
        *SERIES_KEYS, F.unix_date("periodend").alias("day"), "cumulativevalue"
    )
    retained_indices = apply_array_udf(
        simplify_line, INT, "rows.day", "rows.cumulativevalue", tolerance=tolerance
    )
    rows = F.col("rows")
    return (
        collect_series(points, "day")
        .withColumn("kept", retained_indices)
        .select(
            *SERIES_KEYS,
            F.size(rows).cast("long").alias("points"),
            F.transform("kept", lambda i: F.date_from_unix_date(rows[i]["day"])).alias(
                "kept_days"
            ),
            F.transform("kept", lambda i: rows[i]["cumulativevalue"]).alias(
                "kept_values"
            ),
        )
    )
