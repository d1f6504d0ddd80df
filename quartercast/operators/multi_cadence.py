"""Operators that combine multiple cadences of a series.

To avoid a range join between cadences, each series' timeline is split into segments at every period end of
any cadence. A single pass in date order then finds the periods that cover each segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import MATCH_TOLERANCE, match_status
from quartercast.functions.routines import rake
from quartercast.operators.cadence import CADENCES, cadence_sort_key, with_duration_rank
from quartercast.operators.expansion import explode_date_range
from quartercast.operators.series_arrays import with_series_column
from quartercast.operators.versions import VALUE_VERSION_COLUMNS, get_latest_by_series
from quartercast.schemas import PERIOD_KEYS, SERIES_KEYS, SERIES_DAY_KEYS

RAKING_ITERATIONS = 20


def build_cadence_segments(
    feed: DataFrame, cadences: Sequence[str] = CADENCES
) -> DataFrame:
    """Split each series into date ranges between consecutive period ends of any of the ``cadences``.

    ``periods`` lists the periods that cover a segment, in the order of ``cadences``, each with its duration,
    periodend, value and days. ``finest`` is the finest duration in the whole series.
    """
    valid_df = feed.filter(
        all_not_null(*SERIES_DAY_KEYS) & F.col("duration").isin(*cadences)
    )
    cadence_window = Window.partitionBy(*SERIES_KEYS, "duration").orderBy("periodend")
    next_end = F.lead("periodend").over(cadence_window)
    next_period = F.struct(
        "duration",
        next_end.alias("periodend"),
        F.lead("value").over(cadence_window).alias("value"),
        F.datediff(next_end, "periodend").alias("days"),
    )
    periods = get_latest_by_series(
        valid_df, PERIOD_KEYS, VALUE_VERSION_COLUMNS, fans_out=True
    )
    boundaries = with_duration_rank(periods).withColumn("beginning", next_period)

    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("periodend")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_periods = [
        F.last(
            F.when(F.col("duration") == cadence, F.col("beginning")), ignorenulls=True
        ).over(running_window)
        for cadence in cadences
    ]
    next_boundary = F.lead("periodend").over(date_window)
    segments = boundaries.select(
        *SERIES_KEYS,
        F.col("periodend").alias("span_start"),
        F.date_sub(next_boundary, 1).alias("span_end"),
        F.datediff(next_boundary, "periodend").alias("segment_days"),
        F.array(*latest_periods).alias("periods"),
        F.min(cadence_sort_key()).over(series_window)["duration"].alias("finest"),
    )
    active_periods = F.filter("periods", lambda period: period["periodend"].isNotNull())
    return segments.filter(F.col("segment_days") > 0).withColumn(
        "periods", active_periods
    )


def _daily_rate(period: Column) -> Column:
    return period["value"] / period["days"]


def splice_cadences(feed: DataFrame) -> DataFrame:
    """Return each day's value from the finest cadence that has one, preserving history across cadence changes."""
    source = F.get(F.filter("periods", lambda period: period["value"].isNotNull()), 0)
    segments = build_cadence_segments(feed).withColumns(
        {"source_duration": source["duration"], "value": _daily_rate(source)}
    )
    return segments.filter(all_not_null("value")).select(
        *SERIES_KEYS, explode_date_range(), "source_duration", "value"
    )


def reconcile_cadences(
    feed: DataFrame, tolerance: float = MATCH_TOLERANCE
) -> DataFrame:
    """Compare each period of a coarser cadence with the sum of the daily values derived from the finest cadence."""
    first_period = F.get("periods", 0)
    segment_value = F.when(
        first_period["duration"] == F.col("finest"),
        _daily_rate(first_period) * F.col("segment_days"),
    )
    comparison_df = (
        build_cadence_segments(feed)
        .select(
            *SERIES_KEYS,
            "finest",
            "segment_days",
            segment_value.alias("spread"),
            F.inline("periods"),
        )
        .filter(F.col("duration") != F.col("finest"))
        .groupBy(*PERIOD_KEYS, "days", F.col("value").alias("reported_value"))
        .agg(
            F.sum(F.when(all_not_null("spread"), F.col("segment_days")).otherwise(0))
            .cast("int")
            .alias("covered_days"),
            F.sum("spread").alias("spread_value"),
        )
    )
    is_incomplete = F.isnull("reported_value") | (F.col("covered_days") < F.col("days"))
    status = match_status(F.col("spread_value"), F.col("reported_value"), tolerance)
    return comparison_df.withColumn(
        "status", F.when(is_incomplete, "incomplete").otherwise(status)
    ).drop("days")


def rake_weeks_to_months(
    feed: DataFrame, iterations: int = RAKING_ITERATIONS
) -> DataFrame:
    """Disaggregate positive weekly totals to days, raking them to the totals of months the weeks fully cover.

    Each iteration scales to monthly and then weekly totals, so weekly totals take precedence in a conflict.
    Days in the same week and month share a scaling factor, so raking runs on those segments rather than on days.
    """

    def get_positive_period(duration: str) -> Column:
        return F.get(
            F.filter(
                "periods", lambda p: (p["duration"] == duration) & (p["value"] > 0)
            ),
            0,
        )

    week = F.col("week")
    month = F.col("month")
    days = F.col("segment_days")
    covered_days = F.sum(days).over(
        Window.partitionBy(*SERIES_KEYS, month["periodend"])
    )
    segments = (
        build_cadence_segments(feed, ("Week", "Month"))
        .withColumns(
            {"week": get_positive_period("Week"), "month": get_positive_period("Month")}
        )
        .filter(all_not_null("week"))
        .select(
            *SERIES_KEYS,
            "span_start",
            "span_end",
            days,
            (_daily_rate(week) * days).alias("amount"),
            F.unix_date(week["periodend"]).alias("week_label"),
            week["value"].alias("week_total"),
            F.unix_date(month["periodend"]).alias("month_label"),
            F.when(covered_days == month["days"], month["value"]).alias("month_total"),
        )
    )
    input_columns = ("amount", "week_label", "week_total", "month_label", "month_total")
    raked_df = with_series_column(
        segments, "span_start", "raked", rake, *input_columns, passes=iterations
    )
    return raked_df.select(
        *SERIES_KEYS, explode_date_range(), (F.col("raked") / days).alias("value")
    )
