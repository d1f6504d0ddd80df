"""Detect and repair provider data issues that pass row-level validation but distort job results."""

from calendar import MONDAY

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.operators.expansion import build_spans, spread_evenly
from quartercast.operators.quality import CUMULATIVE_TOLERANCE
from quartercast.operators.versions import (
    VERSION_COLUMNS,
    ALL_VERSION_COLUMNS,
    get_latest_by_series,
)
from quartercast.schemas import FEED_SCHEMA, PERIOD_KEYS, SERIES_KEYS

# Cadences that end on a calendar month boundary, so their dates indicate the provider's period-end convention.
_MONTH_ALIGNED_DURATIONS = ("Month", "Quarter", "Year")

# A running total that drops below this fraction of its previous magnitude across a year boundary indicates a reset.
RESET_SHARE_THRESHOLD = 0.9


def label_variants(feed: DataFrame) -> DataFrame:
    """Find series keys that differ from a more frequent key only in case or padding, splitting the series' history.

    Rows are counted per variant first, so only the counts are shuffled.
    """
    normalised_key_window = Window.partitionBy(
        *(F.lower(F.trim(name)) for name in SERIES_KEYS)
    )
    canonical_key = F.min(F.struct(-F.col("feed_rows"), *SERIES_KEYS)).over(
        normalised_key_window
    )
    return (
        feed.filter(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("feed_rows"))
        .withColumns({f"usual_{name}": canonical_key[name] for name in SERIES_KEYS})
        .filter("ticker != usual_ticker or indexname != usual_indexname")
    )


def _count_period_boundaries(week_starts_on: int) -> dict[str, Column]:
    """Build aggregates that count period ends on the first and last day of a month, or of a week for Week rows."""
    period_end = F.col("periodend")
    is_month_aligned = F.col("duration").isin(*_MONTH_ALIGNED_DURATIONS)
    day_of_week = F.when(
        F.col("duration") == "Week",
        F.pmod(F.weekday(period_end) - int(week_starts_on), F.lit(7)),
    )
    return {
        "day_after_ends": F.count_if(
            is_month_aligned & (period_end == F.trunc(period_end, "month"))
        ),
        "last_day_ends": F.count_if(
            is_month_aligned & (period_end == F.last_day(period_end))
        ),
        "day_after_weeks": F.count_if(day_of_week == 0),
        "last_day_weeks": F.count_if(day_of_week == 6),
    }


def _classify_convention() -> Column:
    day_after_counts, last_day_counts = (
        F.array(f"{convention}_ends", f"{convention}_weeks")
        for convention in ("day_after", "last_day")
    )
    return (
        F.when(last_day_counts > day_after_counts, "last_day")
        .when(last_day_counts < day_after_counts, "day_after")
        .otherwise("unknown")
    )


def infer_period_end_conventions(
    feed: DataFrame, week_starts_on: int = MONDAY
) -> DataFrame:
    """Infer whether each series uses exclusive ('day_after') or inclusive ('last_day') period ends.

    The daily conversion expects 'day_after'. The more frequent convention among months, quarters and years is
    chosen. Ties, as in weekly-only series, are broken by the weekday of weekly period ends (``week_starts_on``
    is 0 for Monday). If those also tie, the convention is 'unknown'.
    """
    boundary_counts = (
        count.alias(name)
        for name, count in _count_period_boundaries(week_starts_on).items()
    )
    periods = get_latest_by_series(feed.filter(all_not_null(*SERIES_KEYS)), PERIOD_KEYS)
    return (
        periods.groupBy(*SERIES_KEYS)
        .agg(*boundary_counts)
        .withColumn("convention", _classify_convention())
    )


def expand_to_aligned_days(feed: DataFrame, week_starts_on: int = MONDAY) -> DataFrame:
    """Expand periods to daily rows, shifting 'last_day' series one day forward to align with quarter boundaries."""
    boundary_counts = {
        name: count.over(Window.partitionBy(*SERIES_KEYS))
        for name, count in _count_period_boundaries(week_starts_on).items()
    }
    periods = get_latest_by_series(
        feed.filter(all_not_null(*SERIES_KEYS)),
        PERIOD_KEYS,
        VERSION_COLUMNS,
        fans_out=True,
    ).withColumns(boundary_counts)
    aligned_end = F.date_add(
        "periodend", (_classify_convention() == "last_day").cast("int")
    )
    return spread_evenly(build_spans(periods.withColumn("periodend", aligned_end)))


def undo_cumulative_resets(
    feed: DataFrame, tolerance: float = CUMULATIVE_TOLERANCE
) -> DataFrame:
    """Return the latest version of each period with all feed columns, correcting the running total for resets.

    A reset is explicit if the total equals the period's own value. If the reset period is missing or has a null
    amount, the reset is inferred from a drop across a year boundary that the value does not explain. Such a drop
    counts as a reset unless the series has values of both signs (so it can drop legitimately) and no explicit reset.
    In either case, rows from the drop onwards are flagged ``is_doubtful``. ``carried_over`` is the offset added to
    each total: the sum of the last known totals before each reset so far.
    """
    cadence_window = Window.partitionBy(*SERIES_KEYS, "duration").orderBy("periodend")
    running_window = cadence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.col("cumulativevalue")
    previous_total = F.col("closing.cumulativevalue")
    period_start = F.coalesce(
        F.lag("periodend").over(cadence_window), F.date_sub("periodend", 1)
    )
    known_total = F.when(total.isNotNull(), F.struct(total, "began"))

    is_explicit_reset = F.coalesce(
        F.abs(total - F.col("value")) <= tolerance, F.lit(False)
    )
    has_dropped = F.greatest(
        F.abs(total), F.abs(total - F.col("value"))
    ) < RESET_SHARE_THRESHOLD * F.abs(previous_total)
    is_suspected_reset = F.coalesce(
        ~is_explicit_reset
        & has_dropped
        & (F.year("periodend") > F.year("closing.began")),
        F.lit(False),
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    has_explicit_reset = (
        F.count_if(is_explicit_reset & (F.abs(previous_total) > tolerance)).over(
            series_window
        )
        > 0
    )
    has_one_sign = (
        F.least(
            *(
                F.count_if(F.signum("value") == sign).over(series_window)
                for sign in (-1, 1)
            )
        )
        == 0
    )
    reset_offset = F.when(
        is_explicit_reset | (is_suspected_reset & (has_explicit_reset | has_one_sign)),
        previous_total,
    )
    return (
        get_latest_by_series(
            feed.filter(all_not_null(*PERIOD_KEYS)), PERIOD_KEYS, ALL_VERSION_COLUMNS
        )
        .withColumn("began", period_start)
        .withColumn(
            "closing",
            F.last(known_total, True).over(
                cadence_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("dropped", F.coalesce(reset_offset, F.lit(0.0)))
        .withColumns(
            {
                "carried_over": F.sum("dropped").over(running_window),
                "is_doubtful": F.max(is_suspected_reset).over(running_window),
            }
        )
        .withColumn("cumulativevalue", total + F.col("carried_over"))
        .select(*FEED_SCHEMA.names, "carried_over", "is_doubtful")
    )
