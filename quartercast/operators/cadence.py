"""Selection of the cadence used to convert each series to daily rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null, quoted
from quartercast.operators.skew import broadcast_if_small, skew_aware_join
from quartercast.schemas import SERIES_KEYS

# Known cadences in order of preference. A cadence's rank is its zero-based index; all others get DEFAULT_RANK.
CADENCES = ("Week", "Month", "Quarter", "Year", "Mid-month", "Custom Quarter")
DEFAULT_RANK = 999


def cadence_rank() -> Column:
    """Return the built-in rank of a row's duration. Labels must match exactly."""
    ranks = (
        F.when(F.col("duration") == cadence, rank)
        for rank, cadence in enumerate(CADENCES)
    )
    return F.coalesce(*ranks, F.lit(DEFAULT_RANK))


def with_duration_rank(df: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Add ``duration_rank``, looked up by ``duration`` in ``ranking`` if given, or else from the built-in order."""
    if ranking is None:
        return df.withColumn("duration_rank", cadence_rank())
    rank_lookup = broadcast_if_small(ranking.select("duration", "duration_rank"))
    return df.join(rank_lookup, "duration", "left").fillna(
        {"duration_rank": DEFAULT_RANK}
    )


def cadence_sort_key() -> Column:
    """Return a key that sorts ranked rows by preference: by rank, then by duration in code-point order, nulls first."""
    return F.struct("duration_rank", "duration")


def get_finest_cadence(feed: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Return the duration with the lowest rank in each series. A single row makes a duration eligible.

    Spark uses a sort aggregate for ``min`` over structs, so a hash aggregate first reduces the feed to its few
    distinct labels.
    """
    cadences = with_duration_rank(
        feed.select(*SERIES_KEYS, "duration").distinct(), ranking
    )
    finest_cadences = cadences.groupBy(*SERIES_KEYS).agg(
        F.min(cadence_sort_key()).alias("finest")
    )
    return finest_cadences.select(
        *SERIES_KEYS, "finest.duration", "finest.duration_rank"
    )


def filter_to_finest_cadence(
    feed: DataFrame, ranking: DataFrame | None = None
) -> DataFrame:
    """Keep the rows at each series' finest cadence, unchanged. Series with a null key or null finest cadence are dropped."""
    join_keys = (*SERIES_KEYS, "duration")
    finest_cadences = get_finest_cadence(feed, ranking).select(*join_keys)
    return skew_aware_join(
        feed.filter(all_not_null(*join_keys)), finest_cadences, join_keys
    ).select(*map(quoted, feed.columns))


def profile_durations(feed: DataFrame) -> DataFrame:
    """Report each duration label's rank, row count, series count and number of series converted at that cadence.

    Misspelt labels appear with the default rank.
    """
    series_counts = (
        feed.filter(all_not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS, "duration")
        .agg(F.count("*").alias("feed_rows"))
    )
    is_chosen = cadence_sort_key() == F.min(cadence_sort_key()).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        with_duration_rank(series_counts)
        .withColumn("is_chosen", is_chosen)
        .groupBy("duration", "duration_rank")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.count("*").alias("series_count"),
            F.count_if("is_chosen").alias("chosen_series"),
        )
    )


def check_cadence_coverage(feed: DataFrame) -> DataFrame:
    """Return series that lose history because their finest cadence covers fewer days than another cadence."""
    coverage_days = F.coalesce(
        F.datediff(F.max("periodend"), F.min("periodend")), F.lit(0)
    )
    cadences = (
        feed.filter(all_not_null(*SERIES_KEYS) & F.col("duration").isin(*CADENCES))
        .groupBy(*SERIES_KEYS, "duration")
        .agg(coverage_days.alias("days"))
        .withColumn("rank", cadence_rank())
    )
    series_coverage = cadences.groupBy(*SERIES_KEYS).agg(
        F.min_by("duration", "rank").alias("kept_duration"),
        F.min_by("days", "rank").alias("kept_days"),
        F.max_by("duration", F.struct("days", -F.col("rank"))).alias("widest_duration"),
        F.max("days").alias("widest_days"),
    )
    return series_coverage.filter(F.col("widest_days") > F.col("kept_days"))
