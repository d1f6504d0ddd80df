"""Daily conversion: expand periods at mixed cadences into one row per series and day.

A period runs from the previous period's end (inclusive) to its own end (exclusive), regardless of its duration
label. The earliest period of a series therefore covers no days and only supplies an opening total.
All filtering and sorting is done on period rows; the fan-out into days comes last and is never shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.operators.cadence import cadence_sort_key, with_duration_rank
from quartercast.operators.partitioning import repartition_by_series
from quartercast.operators.versions import (
    VERSION_COLUMNS,
    deduplicate_by_date,
    get_latest_by_series,
)
from quartercast.schemas import PERIOD_KEYS, SERIES_KEYS


def build_spans(
    periods: DataFrame,
    ranking: DataFrame | None = None,
    *,
    series: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the date range, daily rate and opening total of each period at its series' finest cadence.

    ``periods`` must be deduplicated. Rows with a null ``periodend`` count towards cadence selection and are then
    dropped. ``series`` lists the key columns that identify a series.
    """
    finest_duration = F.min(cadence_sort_key()).over(Window.partitionBy(*series))[
        "duration"
    ]
    ranked_periods = with_duration_rank(periods, ranking)
    finest_periods = ranked_periods.withColumn("finest", finest_duration).filter(
        "duration = finest and periodend is not null"
    )
    period_window = Window.partitionBy(*series, "duration").orderBy("periodend")
    span_start = F.lag("periodend").over(period_window)
    days_in_period = F.datediff("periodend", span_start)
    spans = finest_periods.select(
        *series,
        "duration",
        span_start.alias("span_start"),
        F.date_sub("periodend", 1).alias("span_end"),
        days_in_period.alias("days_in_period"),
        (F.col("value") / days_in_period).alias("daily_value"),
        F.coalesce(F.lag("cumulativevalue").over(period_window), F.lit(0.0)).alias(
            "opening_cumulative"
        ),
    )
    return spans.filter(all_not_null("span_start"))


def get_period_spans(feed: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Return a compact form of the daily rows: one span per selected period, except each series' earliest.

    ``ranking`` is a table of ``duration`` and ``duration_rank`` that overrides the built-in order.
    """
    return build_spans(
        get_latest_by_series(
            feed.filter(all_not_null(*SERIES_KEYS)),
            PERIOD_KEYS,
            VERSION_COLUMNS,
            fans_out=True,
        ),
        ranking,
    )


def explode_date_range(
    start_date: Column | str = "span_start", end_date: Column | str = "span_end"
) -> Column:
    """Explode an inclusive date range into one row per day, aliased as ``periodend``."""
    return F.explode(F.sequence(start_date, end_date)).alias("periodend")


def day_of_span() -> Column:
    """Return the one-based day number within a span."""
    return F.datediff("periodend", "span_start") + 1


def spread_evenly(
    spans: DataFrame, *carried: str, between: tuple[date, date] | None = None
) -> DataFrame:
    """Expand each span into daily rows with equal values and a running total.

    ``carried`` lists extra columns to pass through. ``between`` limits the output to an inclusive date range.
    """
    start_date = F.col("span_start")
    end_date = F.col("span_end")
    if between:
        start_date = F.greatest(start_date, F.lit(between[0]))
        end_date = F.least(end_date, F.lit(between[1]))
        spans = spans.filter(start_date <= end_date)
    return spans.select("*", explode_date_range(start_date, end_date)).select(
        *SERIES_KEYS,
        "periodend",
        F.col("daily_value").alias("value"),
        (F.col("opening_cumulative") + day_of_span() * F.col("daily_value")).alias(
            "cumulativevalue"
        ),
        *carried,
    )


def expand_to_days(feed: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Convert a feed to daily rows. Daily values sum to their period's value, and each series has no date gaps."""
    return spread_evenly(get_period_spans(feed, ranking))


def get_changed_days(merged_versions: DataFrame) -> DataFrame:
    """Return the daily rows that incoming periods insert, update or delete (``is_gone``), given ``merge_versions`` output.

    Spans are diffed before they are exploded, so one new week yields seven rows rather than the full history.
    """
    old_spans = build_spans(merged_versions.filter("is_known"))
    new_spans = build_spans(merged_versions.filter("is_latest"))
    changed_spans = (
        old_spans.withColumn("change", F.lit(-1))
        .unionByName(new_spans.withColumn("change", F.lit(1)))
        .groupBy(*new_spans.columns)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    days = spread_evenly(repartition_by_series(changed_spans), "change")
    deduplicated_days = deduplicate_by_date(days, SERIES_KEYS, ["change"])
    return deduplicated_days.withColumn("is_gone", F.col("change") < 0).drop("change")


def compute_planned_row_counts(
    feed: DataFrame, ranking: DataFrame | None = None
) -> DataFrame:
    """Count the rows that the daily and quarterly jobs would read and write, per ticker.

    A series' days are contiguous from its first period end to its last, so no daily rows need to be generated.
    """
    cadences = (
        feed.filter(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS, "duration")
        .agg(
            F.count("*").alias("feed_rows"),
            F.min("periodend").alias("first_day"),
            F.date_sub(F.max("periodend"), 1).alias("last_day"),
        )
    )
    has_days = all_not_null("duration") & (F.col("first_day") <= F.col("last_day"))
    series_coverage = (
        with_duration_rank(cadences, ranking)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.min_by(
                F.when(has_days, F.struct("first_day", "last_day")), cadence_sort_key()
            ).alias("covered"),
        )
    )
    first_day = F.col("covered.first_day")
    last_day = F.col("covered.last_day")
    end_quarter_exclusive = F.year(last_day) * 4 + F.floor(F.month(last_day) / 3)
    start_quarter = F.year(first_day) * 4 + F.quarter(first_day) - 1
    return series_coverage.groupBy("ticker").agg(
        F.sum("feed_rows").alias("feed_rows"),
        F.count("*").alias("series_count"),
        F.count_if(first_day.isNull()).alias("empty_series"),
        F.coalesce(F.sum(F.datediff(last_day, first_day) + 1), F.lit(0)).alias(
            "day_rows"
        ),
        F.coalesce(F.sum(end_quarter_exclusive - start_quarter), F.lit(0)).alias(
            "report_rows"
        ),
    )
