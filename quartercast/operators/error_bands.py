"""Error bands for mid-quarter forecasts, based on historical forecast errors for the same index name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.operators.progress import HistoryScope, get_mid_quarter_snapshots
from quartercast.operators.skew import (
    WindowColumns,
    skew_aware_join,
    with_window_columns,
)
from quartercast.schemas import SERIES_QUARTER_KEYS
from quartercast.sources.scratch import materialize

MIN_PAST_FORECASTS = 5


def forecast_error_bands(
    feed: DataFrame,
    lower: float = 0.1,
    upper: float = 0.9,
    weight: float = DEFAULT_WEIGHT,
) -> DataFrame:
    """Compute bounds by scaling each positive forecast by exact percentiles of its index's past total/forecast ratios."""
    forecast = F.col("hybrid_forecast")
    outcomes = materialize(
        get_mid_quarter_snapshots(feed, HistoryScope.EARLIER, weight)
        .filter(forecast > 0)
        .select(
            *SERIES_QUARTER_KEYS,
            forecast,
            F.try_divide("quarter_total", forecast).alias("ratio"),
        )
    )
    has_enough_history = F.col("past_forecasts") >= MIN_PAST_FORECASTS
    percentiles = compute_historical_percentiles(outcomes, lower=lower, upper=upper)
    return skew_aware_join(
        outcomes, percentiles, ["indexname", "quarter_start"], "left"
    ).select(
        *SERIES_QUARTER_KEYS,
        forecast,
        F.coalesce("past_forecasts", F.lit(0)).alias("past_forecasts"),
        F.when(has_enough_history, forecast * F.col("lower")).alias("lower_bound"),
        F.when(has_enough_history, forecast * F.col("upper")).alias("upper_bound"),
    )


def compute_historical_percentiles(
    outcomes: DataFrame, **quantiles: float
) -> DataFrame:
    """Compute exact interpolated percentiles of ``ratio`` over all earlier quarters, per index name and quarter.

    This avoids collecting an index's history in one task or replicating ratios to every later quarter. An index's
    n ratios are ranked once and split into about sqrt(n) bins. Counts per bin and quarter identify the bins that
    contain the required ranks, and only those bins are joined back to their rows.
    """
    rank_window = WindowColumns(
        ["indexname"],
        ["ratio", "quarter_start"],
        running={"rank": F.lit(1)},
        overall={"size": F.count("*")},
    )
    binned = with_window_columns(
        outcomes.select("indexname", "quarter_start", "ratio"), rank_window
    ).select(
        "indexname",
        "quarter_start",
        "ratio",
        F.floor(F.col("rank") / F.sqrt("size")).alias("bin"),
    )

    def quantile_position(quantile: float) -> Column:
        """Return the quantile's zero-based fractional position among the earlier ratios in ascending order."""
        return (F.col("past_forecasts") - 1) * quantile

    bin_offset = F.col("below")
    overlaps_bin = [
        (quantile_position(q) > bin_offset - 1)
        & (quantile_position(q) < bin_offset + F.col("inside"))
        for q in quantiles.values()
    ]
    candidate_bins = _count_history_per_bin(binned).filter(
        F.array_contains(F.array(*overlaps_bin), True)
    )

    bin_window = Window.partitionBy("indexname", "bin", "target").orderBy("ratio")
    interpolation_weights = {
        name: F.greatest(1 - F.abs(F.col("place") - quantile_position(q)), F.lit(0.0))
        for name, q in quantiles.items()
    }
    return (
        binned.join(candidate_bins, ["indexname", "bin"])
        .filter(F.col("quarter_start") < F.col("target"))
        .withColumn("place", bin_offset + F.row_number().over(bin_window) - 1)
        .groupBy("indexname", F.col("target").alias("quarter_start"), "past_forecasts")
        .agg(
            *(
                F.sum(F.col("ratio") * weight).alias(name)
                for name, weight in interpolation_weights.items()
            )
        )
    )


def _count_history_per_bin(binned: DataFrame) -> DataFrame:
    """Count the earlier ratios ``inside`` each bin, ``below`` it and in total, for each ``target`` quarter."""
    bin_counts = (
        binned.groupBy("indexname", "bin", "quarter_start")
        .count()
        .groupBy("indexname", "bin")
        .agg(F.collect_list(F.struct("quarter_start", "count")).alias("counts"))
    )
    target_quarters = binned.groupBy("indexname").agg(
        F.collect_set("quarter_start").alias("targets")
    )
    prior_counts = F.filter(
        "counts", lambda entry: entry["quarter_start"] < F.col("target")
    )
    running_window = Window.partitionBy("indexname", "target").orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bin_counts.join(target_quarters, "indexname")
        .withColumn("target", F.explode("targets"))
        .withColumn(
            "inside",
            F.aggregate(
                prior_counts,
                F.lit(0).cast("long"),
                lambda acc, entry: acc + entry["count"],
            ),
        )
        .select(
            "indexname",
            "bin",
            "target",
            "inside",
            (F.sum("inside").over(running_window) - F.col("inside")).alias("below"),
            F.sum("inside").over(full_window).alias("past_forecasts"),
        )
    )
