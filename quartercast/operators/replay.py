"""Point-in-time backtest of both jobs at every past mid-quarter, using only the periods published by then.

A *replay* is keyed by its quarter's start date, and its cutoff is midnight UTC at the start of that quarter's
third month. Each version of a period is replicated to the replays in which it was available. Periods are never
exploded into daily rows: a span's contribution to any sum is its daily value multiplied by a day count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.operators.expansion import get_period_spans, build_spans
from quartercast.operators.partitioning import repartition_by_series
from quartercast.operators.progress import with_forecasts
from quartercast.operators.versions import (
    VERSION_COLUMNS,
    deduplicate_by_date,
    get_latest_versions,
)
from quartercast.schemas import PERIOD_KEYS, SERIES_KEYS, SERIES_QUARTER_KEYS

_REPLAY_KEYS = (*SERIES_KEYS, "replay")


def replay_forecasts(feed: DataFrame, weight: float = DEFAULT_WEIGHT) -> DataFrame:
    """Return the point-in-time nowcast for each series and quarter, with the ``final_total`` from the full feed.

    Cadence, versions and the seasonal curve are as of the cutoff. Rows with no release time are excluded from replays.
    """
    segments = _split_spans_by_quarter(
        build_spans(_get_point_in_time_periods(feed), series=_REPLAY_KEYS),
        until=dates.mid_quarter("replay") - 1,
    )
    forecasts = with_forecasts(_compute_replay_progress(segments), weight)
    final_total = _sum_over_days(F.col("days")).alias("final_total")
    totals = (
        _split_spans_by_quarter(get_period_spans(feed))
        .groupBy(*SERIES_QUARTER_KEYS)
        .agg(final_total)
    )
    return forecasts.join(totals, list(SERIES_QUARTER_KEYS), "left").select(
        *SERIES_QUARTER_KEYS,
        "known_duration",
        "as_of_date",
        "quarter_to_date_value",
        "simple_forecast",
        "hybrid_forecast",
        "final_total",
    )


def _explode_quarters(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive date range into the start date of each calendar quarter it overlaps."""
    first_quarter = dates.quarter_start(start_date)
    last_quarter = dates.quarter_start(end_date)
    return F.explode(
        F.when(
            first_quarter <= last_quarter,
            F.sequence(first_quarter, last_quarter, F.expr("interval 3 months")),
        )
    )


def _sum_over_days(days: Column) -> Column:
    return F.sum(F.col("daily_value") * days)


def _get_point_in_time_periods(feed: DataFrame) -> DataFrame:
    """Return the latest version of each period as of every replay whose quarter the series may cover."""
    # A release in a quarter's third month is past the cutoff for that quarter's replay.
    first_replay = dates.quarter_start(
        F.add_months(dates.utc_date("releaseddate"), 3 - dates.MID_QUARTER_MONTHS)
    )
    released_df = feed.filter(all_not_null(*SERIES_KEYS, "releaseddate")).withColumn(
        "first_replay", first_replay
    )
    versions = repartition_by_series(
        get_latest_versions(
            released_df, (*PERIOD_KEYS, "first_replay"), VERSION_COLUMNS
        ),
        fans_out=True,
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    first_end = F.min("periodend").over(series_window)
    last_end = F.max("periodend").over(series_window)
    replay_bounds = {"since": F.greatest("first_replay", first_end), "until": last_end}
    replay_versions = versions.withColumns(replay_bounds).withColumn(
        "replay", _explode_quarters(F.col("since"), F.col("until"))
    )
    return deduplicate_by_date(
        replay_versions.select("replay", *PERIOD_KEYS, *VERSION_COLUMNS),
        (*_REPLAY_KEYS, "duration"),
        VERSION_COLUMNS,
    )


def _split_spans_by_quarter(spans: DataFrame, until: Column | None = None) -> DataFrame:
    """Split spans at quarter boundaries, truncate them after ``until``, and add ``last_day`` and a ``days`` count."""
    start_date = F.col("span_start")
    end_date = F.col("span_end") if until is None else F.least("span_end", until)
    segments = spans.filter(start_date <= end_date).withColumn(
        "quarter_start", _explode_quarters(start_date, end_date)
    )
    clipped_segments = segments.withColumn(
        "last_day", F.least(end_date, dates.quarter_end("quarter_start"))
    )
    return clipped_segments.withColumn(
        "days", F.datediff("last_day", F.greatest(start_date, "quarter_start")) + 1
    )


def _compute_replay_progress(segments: DataFrame) -> DataFrame:
    """Compute each replay's quarter-to-date metrics and earlier quarters' mean share after the same number of days."""
    days = F.col("days")
    elapsed_days = F.col("day_of_quarter")
    is_current = F.col("quarter_start") == F.col("replay")
    quarter_window = Window.partitionBy(*_REPLAY_KEYS, "quarter_start").orderBy(
        "last_day"
    )
    segments_with_offsets = segments.withColumns(
        {
            "day_of_quarter": F.sum(F.when(is_current, days)).over(
                Window.partitionBy(*_REPLAY_KEYS)
            ),
            "days_before": F.sum(days).over(quarter_window) - days,
        }
    )
    included_days = F.when(
        elapsed_days > F.col("days_before"),
        F.least(days, elapsed_days - F.col("days_before")),
    )
    quarters = segments_with_offsets.filter(elapsed_days > 0).groupBy(
        *_REPLAY_KEYS, "duration", elapsed_days, "quarter_start"
    )
    quarters = quarters.agg(
        F.max("last_day").alias("last_day"),
        _sum_over_days(days).alias("total"),
        F.when(
            F.sum(days) >= elapsed_days,
            F.try_divide(_sum_over_days(included_days), _sum_over_days(days)),
        ).alias("share"),
    )
    replays = quarters.groupBy(
        *_REPLAY_KEYS, F.col("duration").alias("known_duration"), elapsed_days
    ).agg(
        dates.days_in_quarter("replay").alias("days_in_quarter"),
        F.max("last_day").alias("as_of_date"),
        F.max(F.when(is_current, F.col("total"))).alias("quarter_to_date_value"),
        F.avg(F.when(~is_current, F.col("share"))).alias("avg_cum_prop"),
    )
    return replays.withColumnRenamed("replay", "quarter_start")
