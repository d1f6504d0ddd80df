"""Period-to-daily conversions that preserve period totals while distributing values non-uniformly across days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.routines import solve_tridiagonal
from quartercast.operators.expansion import (
    day_of_span,
    explode_date_range,
    get_period_spans,
)
from quartercast.operators.partitioning import expand_lookup_to_series
from quartercast.operators.series_arrays import with_series_column
from quartercast.operators.versions import day_rows
from quartercast.schemas import SERIES_KEYS, SERIES_DAY_KEYS


def expand_to_smooth_days(feed: DataFrame) -> DataFrame:
    """Expand periods to days, minimizing squared first differences while preserving totals (Boot, Feibes and Lisman).

    The optimum is a parabola within each period, determined by the period's mean and by the steps ``a`` into it
    and ``b`` out of it: the first day is ``mean - near_coeff*a - far_coeff*b`` and the last is
    ``mean + far_coeff*a + near_coeff*b``. Each step must also equal the difference between its two adjacent days,
    which gives a tridiagonal system with one equation per period boundary. The exact solution therefore takes
    one pass over the periods. Boundaries next to a null period are not smoothed.
    """
    length = F.col("days_in_period").cast("double")
    mean = F.col("daily_value")
    near_coeff = (length - 1) * (2 * length - 1) / (6 * length)
    far_coeff = (length - 1) * (length + 1) / (6 * length)
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("span_start")
    mean_diff = F.lead(mean).over(series_window) - mean
    equation = {
        "below": F.when(mean_diff.isNull(), 0.0).otherwise(far_coeff),
        "diagonal": F.when(mean_diff.isNull(), 1.0).otherwise(
            1 + near_coeff + F.lead(near_coeff).over(series_window)
        ),
        "above": F.when(mean_diff.isNull(), 0.0).otherwise(
            F.lead(far_coeff).over(series_window)
        ),
        "jump": F.coalesce(mean_diff, F.lit(0.0)),
    }
    equations_df = (
        get_period_spans(feed)
        .drop("duration", "opening_cumulative")
        .withColumns(equation)
    )
    solved_df = with_series_column(
        equations_df, "span_start", "step_out", solve_tridiagonal, *equation
    )

    step_in = F.lag("step_out", default=0.0).over(series_window)
    step_out = F.col("step_out")
    parabolas_df = solved_df.withColumns(
        {
            "first_value": mean - near_coeff * step_in - far_coeff * step_out,
            "step_in": step_in,
            "bend": (step_out - step_in) / length,
        }
    )
    k = day_of_span().cast("double")
    return parabolas_df.select("*", explode_date_range()).select(
        *SERIES_DAY_KEYS,
        F.date_add("span_end", 1).alias("source_periodend"),
        (
            F.col("first_value") + (k - 1) * (F.col("step_in") + F.col("bend") * k / 2)
        ).alias("value"),
    )


def learn_weekday_weights(day_feed: DataFrame) -> DataFrame:
    """Compute the mean ratio of positive daily values to their series mean, per index name and weekday (0 is Monday).

    Values are pre-aggregated by series and weekday, so a high-frequency index name shuffles only those sums.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    series_mean = F.sum("amount").over(series_window) / F.sum("days").over(
        series_window
    )
    return (
        day_rows(day_feed)
        .filter(F.col("value") > 0)
        .groupBy(*SERIES_KEYS, F.weekday("periodend").alias("weekday"))
        .agg(F.sum("value").alias("amount"), F.count("*").alias("days"))
        .withColumn("relative", F.col("amount") / series_mean)
        .groupBy("indexname", "weekday")
        .agg((F.sum("relative") / F.sum("days")).alias("weight"))
    )


def spread_by_weekday(feed: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate each period's total to days in proportion to its index name's ``weights``, which default to 1.

    Weights are joined before periods are exploded into days, using the series keys to avoid skew on index name.
    Each period's weight sum is derived from its weekday counts, so the daily rows need no further aggregation.
    """
    weekday_aggs = [
        F.max(F.when(F.col("weekday") == weekday, F.col("weight")))
        for weekday in range(7)
    ]
    patterns_df = weights.groupBy("indexname").agg(
        F.array(*weekday_aggs).alias("pattern")
    )
    weekday_weights = [
        F.coalesce(F.get("pattern", weekday), F.lit(1.0)) for weekday in range(7)
    ]
    weekday_offsets = [
        F.pmod(weekday - F.weekday("span_start"), F.lit(7)) for weekday in range(7)
    ]
    weekday_counts = [
        F.ceil((F.col("days_in_period") - offset) / 7) for offset in weekday_offsets
    ]
    weight_sum = sum(
        weight * count for weight, count in zip(weekday_weights, weekday_counts)
    )
    weight = F.get("pattern", F.weekday("periodend"))
    return (
        get_period_spans(feed)
        .join(
            expand_lookup_to_series(patterns_df, "indexname", feed),
            list(SERIES_KEYS),
            "left",
        )
        .withColumns(
            {
                "pattern": F.array(*weekday_weights),
                "unit": F.col("daily_value") * F.col("days_in_period") / weight_sum,
            }
        )
        .select("*", explode_date_range())
        .select(
            *SERIES_DAY_KEYS,
            weight.alias("weight"),
            (weight * F.col("unit")).alias("value"),
        )
    )
