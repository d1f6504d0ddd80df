"""Offline change point detection that segments each series into constant-level episodes to date its shocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.routines import split_into_levels
from quartercast.operators.series_arrays import with_series_column
from quartercast.operators.versions import get_latest_days
from quartercast.schemas import SERIES_KEYS

EPISODE_PENALTY = 0.25
MAX_TRANSIENT_WEEKS = 5

# A week needs at least MIN_DAYS days of data, and a mean above MIN_MEAN so that its logarithm is defined.
MIN_DAYS = 5
MIN_MEAN = 0.001


def detect_level_episodes(
    feed_df: DataFrame, penalty: float = EPISODE_PENALTY
) -> DataFrame:
    """Return the mean daily value per series and week, with its episode's first week and geometric mean ``level``.

    The segmentation minimises the squared deviation of the log weekly means plus ``penalty`` per episode.
    An episode is transient (``passing``) if it is short and lies above both its neighbours, or below both.
    """
    weekly_mean = F.col("weekly_mean")
    weekly_df = (
        get_latest_days(feed_df)
        .groupBy(
            *SERIES_KEYS, dates.period_start("periodend", "Week").alias("week_start")
        )
        .agg(F.when(F.count("*") >= MIN_DAYS, F.avg("value")).alias("weekly_mean"))
        .filter(weekly_mean > MIN_MEAN)
        .withColumn("height", F.log(weekly_mean))
    )
    segmented_df = with_series_column(
        weekly_df, "week_start", "episode", split_into_levels, "height", cost=penalty
    )
    episodes = segmented_df.repartition(*SERIES_KEYS).groupBy(*SERIES_KEYS, "episode")
    episodes = episodes.agg(
        F.min("week_start").alias("episode_start"),
        F.exp(F.avg("height")).alias("level"),
        F.collect_list(F.struct("week_start", weekly_mean)).alias("weeks"),
    )
    episode_window = Window.partitionBy(*SERIES_KEYS).orderBy("episode")
    level = F.col("level")
    is_local_extremum = (level - F.lag(level).over(episode_window)) * (
        level - F.lead(level).over(episode_window)
    ) > 0
    is_short = F.size("weeks") <= MAX_TRANSIENT_WEEKS
    flagged_df = episodes.withColumn(
        "passing", is_short & F.coalesce(is_local_extremum, F.lit(False))
    )
    return flagged_df.select(
        *SERIES_KEYS, F.inline("weeks"), "episode_start", level, "passing"
    )
