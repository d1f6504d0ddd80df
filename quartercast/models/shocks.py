"""A mid-quarter forecast that discounts transient shocks and extrapolates persistent level shifts.

Each of the eight weeks before the third month is aggregated to its median daily value, which removes weekday
seasonality and single-day outliers, and divided by that week's seasonal index from the series' prior quarters. A week
is a shock if it is far from the baseline, including relative to the series' historical variability. A level shift
requires a change point at least three weeks back, after which all weeks are shocks in the same direction relative to
the preceding weeks; weeks without data are skipped. If several change points qualify, the best fit is used. The rest
of the quarter is forecast from the post-shift weeks, or from the non-shock weeks if there is no shift. Observed values
count toward the total unadjusted. No data after the snapshot is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import array_median, all_not_null
from quartercast.operators.progress import summarise_quarters
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS, SERIES_QUARTER_KEYS

LOOKBACK_WEEKS = 8
MIN_LEVEL_SHIFT_WEEKS = 3
SHOCK_THRESHOLD = 0.2

# A shock must also exceed this multiple of the series' median weekly deviation in prior quarters.
DEVIATION_MULTIPLIER = 5


def _compute_weekly_levels(feed_df: DataFrame) -> DataFrame:
    """Compute the snapshot, totals and weekly medians (``weeks``, latest first) per series and quarter.

    An extra, final element of ``weeks`` covers the quarter's first few days, before the lookback period.
    """
    day, value = F.col("periodend"), F.col("value")
    weeks_before = F.floor(
        (F.datediff(dates.mid_quarter(dates.quarter_start(day)), day) - 1) / 7
    )
    is_pre_snapshot = F.col("week") >= 0
    snapshot = F.min(F.when(~is_pre_snapshot, F.struct(day, value)))
    total_to_date = (
        F.sum(F.when(is_pre_snapshot, value).otherwise(0.0)) + snapshot["value"]
    )
    return summarise_quarters(
        get_latest_days(feed_df).withColumn("week", weeks_before),
        snapshot["periodend"].alias("as_of_date"),
        total_to_date.alias("to_date"),
        (
            total_to_date
            / (F.count_if(is_pre_snapshot) + 1)
            * dates.days_in_quarter("quarter_start")
        ).alias("simple_forecast"),
        F.array(
            *(
                F.median(F.when(F.col("week") == week_index, value))
                for week_index in range(LOOKBACK_WEEKS + 1)
            )
        ).alias("weeks"),
    ).filter(all_not_null("as_of_date"))


def _shock_direction(level: Column, baseline: Column) -> Column:
    """Return 1 or -1 if ``level`` is a shock above or below ``baseline``, otherwise 0."""
    return F.when(
        F.abs(level - baseline) > F.col("tolerance") * F.abs(baseline),
        F.signum(level - baseline),
    ).otherwise(0.0)


def _detect_change_point(weeks: Column, initial_level: Column) -> Column:
    """Return a level shift's ``age`` in weeks and the levels ``before`` and ``since``, or null if there is no shift.

    If only one or two earlier weeks differ from the new level, they may have been a transient shock. In that case,
    ``initial_level``, from the quarter's first days, must not be closer to the new level than to the old.
    """

    def split_at(age: Column) -> Column:
        recent = F.array_compact(F.slice(weeks, 1, age))
        older = F.array_compact(F.slice(weeks, age + 1, LOOKBACK_WEEKS))
        new_level = array_median(recent)
        old_level = F.coalesce(array_median(older), initial_level)
        fields = {
            "age": age,
            "recent": recent,
            "older": older,
            "since": new_level,
            "before": old_level,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def is_level_shift(candidate: Column) -> Column:
        direction = _shock_direction(candidate.since, candidate.before)
        is_sustained = F.forall(
            candidate.recent,
            lambda week: _shock_direction(week, candidate.before) * direction > 0,
        )
        n_deviating_weeks = F.size(
            F.filter(
                candidate.older,
                lambda week: _shock_direction(candidate.since, week) != 0,
            )
        )
        is_reversion = (n_deviating_weeks < MIN_LEVEL_SHIFT_WEEKS) & (
            F.abs(initial_level - candidate.since)
            < F.abs(initial_level - candidate.before)
        )
        return (
            is_sustained
            & (F.size(candidate.recent) >= MIN_LEVEL_SHIFT_WEEKS - 1)
            & ~F.coalesce(is_reversion, F.lit(False))
        )

    def sum_abs_deviations(segment: Column, level: Column) -> Column:
        return F.aggregate(
            segment, F.lit(0.0), lambda acc, week: acc + F.abs(week - level)
        )

    def score_candidate(candidate: Column) -> Column:
        cost = sum_abs_deviations(
            candidate.recent, candidate.since
        ) + sum_abs_deviations(candidate.older, candidate.before)
        return F.struct(
            cost, *(candidate[name].alias(name) for name in ("age", "since", "before"))
        )

    candidates = F.transform(
        F.sequence(F.lit(MIN_LEVEL_SHIFT_WEEKS), F.lit(LOOKBACK_WEEKS - 1)), split_at
    )
    return F.array_min(
        F.transform(F.filter(candidates, is_level_shift), score_candidate)
    )


def shock_adjusted_forecast(
    feed_df: DataFrame, shock_size: float = SHOCK_THRESHOLD
) -> DataFrame:
    """Return one forecast per series and quarter. A week's relative deviation must exceed ``shock_size`` to be a shock.

    ``passing_shock_weeks`` counts the weeks discounted as transient shocks, and ``level_shift`` is the persistent
    change as a fraction of the previous level, or null if there is none.
    """
    history_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weeks = F.col("weeks")
    baseline = F.col("normal")
    level = F.col("level")

    def deseasonalise(week_index: int) -> Column:
        seasonal_factor = array_median(
            F.collect_list(F.try_divide(weeks[week_index], "typical_week")).over(
                history_window
            )
        )
        return weeks[week_index] / F.when(
            seasonal_factor > 0, seasonal_factor
        ).otherwise(1.0)

    deviation = array_median(
        F.transform(weeks, lambda week: F.abs(F.try_divide(week, baseline) - 1))
    )
    historical_deviation = array_median(F.collect_list(deviation).over(history_window))

    shift = F.col("shift")
    non_shock_weeks = F.filter(
        weeks, lambda week: _shock_direction(week, baseline) == 0
    )
    pre_shift_weeks = F.slice(
        weeks, F.coalesce(shift.age, F.lit(0)) + 1, LOOKBACK_WEEKS
    )
    transient_shocks = F.filter(
        pre_shift_weeks,
        lambda week: _shock_direction(week, F.coalesce(shift.before, baseline)) != 0,
    )

    flat_remainder = level * F.datediff("quarter_end", "as_of_date")
    remainder_ratio = F.when(
        F.col("is_complete"),
        F.try_divide(F.col("feed_total") - F.col("to_date"), flat_remainder),
    )
    median_remainder_ratio = F.coalesce(
        array_median(F.collect_list(remainder_ratio).over(history_window)), F.lit(1.0)
    )
    forecast = F.col("to_date") + flat_remainder * median_remainder_ratio
    return (
        _compute_weekly_levels(feed_df)
        .withColumn("typical_week", array_median(weeks))
        .withColumns(
            {
                "weeks": F.array(*map(deseasonalise, range(LOOKBACK_WEEKS))),
                "lead_in": deseasonalise(LOOKBACK_WEEKS),
            }
        )
        .withColumn("normal", array_median(weeks))
        .withColumn(
            "tolerance",
            F.greatest(F.lit(shock_size), DEVIATION_MULTIPLIER * historical_deviation),
        )
        .withColumn("shift", _detect_change_point(weeks, F.col("lead_in")))
        .withColumn("level", F.coalesce(shift.since, array_median(non_shock_weeks)))
        .select(
            *SERIES_QUARTER_KEYS,
            "as_of_date",
            F.size(transient_shocks).alias("passing_shock_weeks"),
            F.try_divide(shift.since - shift.before, F.abs(shift.before)).alias(
                "level_shift"
            ),
            "simple_forecast",
            F.coalesce(forecast, "simple_forecast").alias("adjusted_forecast"),
            F.col("feed_total").alias("quarter_total"),
        )
    )
