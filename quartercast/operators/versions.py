"""Deduplication, merging and history tracking for the published versions of each period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.operators.partitioning import (
    repartition_by_series,
    presort_by_key_and_date,
)
from quartercast.operators.skew import (
    AddColumns,
    WindowColumns,
    apply_per_group,
    split_hot_groups_with_count,
)
from quartercast.schemas import DAY, PERIOD_KEYS, SERIES_KEYS, SERIES_DAY_KEYS

# Versions are ordered column by column, nulls first: by release date, with the value columns as tiebreakers.
VERSION_COLUMNS = ("releaseddate", "value", "cumulativevalue")
VALUE_VERSION_COLUMNS = ("releaseddate", "value")
ALL_VERSION_COLUMNS = (*VERSION_COLUMNS, "yoychange", "indexhealth", "remark")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest version of each key, ordered by ``version_cols``. Duplicates are dropped before the shuffle."""
    if not version_cols:
        return df.select(*keys).distinct()
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def get_newer_versions(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key if it is new or supersedes the existing row, included as ``replaced``."""
    existing_df = existing_df.select(
        *keys, F.struct(*version_cols).alias("_known"), F.struct("*").alias("replaced")
    )
    joined_df = get_latest_versions(incoming_df, keys, version_cols).join(
        existing_df, list(keys), "left"
    )
    return joined_df.filter(
        F.isnull("_known") | (F.struct(*version_cols) > F.col("_known"))
    ).drop("_known")


def get_latest_by_series(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    *,
    fans_out: bool = False
) -> DataFrame:
    """Return the latest version per key, partitioned by series. ``keys`` must include the series keys and periodend.

    After deduplication a series' size is bounded by its date range, so per-series windows and aggregates can
    follow without another shuffle. Hot series are deduplicated before repartitioning to avoid skew.
    """
    normal_df, hot_df, row_count = split_hot_groups_with_count(
        df.select(*keys, *version_cols), SERIES_KEYS
    )
    bounded_df = (
        normal_df
        if hot_df is None
        else normal_df.unionByName(get_latest_versions(hot_df, keys, version_cols))
    )
    return deduplicate_by_date(
        repartition_by_series(bounded_df, row_count=row_count, fans_out=fans_out),
        _non_date_keys(keys),
        version_cols,
    )


def merge_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Union the existing rows (one per key) with the latest incoming rows, partitioned by series.

    ``is_known`` flags the state before the merge and ``is_latest`` the state after, so both states and their
    diff come from one shuffle. The existing row takes precedence over a replay of the same version.
    """
    old_df = existing_df.select(*keys, *version_cols).withColumn(
        "is_known", F.lit(True)
    )
    new_df = get_latest_versions(incoming_df, keys, version_cols).withColumn(
        "is_known", F.lit(False)
    )
    combined_df = presort_by_key_and_date(
        repartition_by_series(old_df.unionByName(new_df)), _non_date_keys(keys)
    )
    return combined_df.withColumn(
        "is_latest",
        is_latest_version(_non_date_keys(keys), (*version_cols, "is_known")),
    )


def _non_date_keys(keys: Sequence[str]) -> list[str]:
    return [name for name in keys if name != "periodend"]


def deduplicate_by_date(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest version per key and periodend. Expects ``df`` to be partitioned by series."""
    flagged_df = presort_by_key_and_date(df, keys).withColumn(
        "_is_last", is_latest_version(keys, version_cols)
    )
    return flagged_df.filter("_is_last").drop("_is_last")


def is_latest_version(keys: Sequence[str], version_cols: Sequence[str]) -> Column:
    """Flag the single latest row by ``version_cols`` for each key and periodend, including a null periodend."""
    window = Window.partitionBy(*keys).orderBy("periodend", *version_cols)
    has_next = F.lead(F.lit(True), default=False).over(window)
    return ~(has_next & F.lead("periodend").over(window).eqNullSafe(F.col("periodend")))


def day_rows(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Filter to Day rows with non-null series keys, date and ``value_cols``. Duplicates are kept."""
    return feed.filter(
        (F.col("duration") == DAY) & all_not_null(*SERIES_DAY_KEYS, *value_cols)
    )


def get_latest_days(
    feed: DataFrame, value_cols: Sequence[str] = ("value",)
) -> DataFrame:
    """Return the latest release with non-null ``value_cols`` for each series and day, partitioned by series."""
    return get_latest_by_series(
        day_rows(feed, *value_cols), SERIES_DAY_KEYS, ("releaseddate", *value_cols)
    )


def build_restatement_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each period's published versions, so past runs can be reproduced.

    A release creates a new version only if it changes the values. The current version has a null ``valid_to``.
    """
    value_cols = ("value", "cumulativevalue")
    values = F.struct(*value_cols)
    lag_spec = WindowColumns(PERIOD_KEYS, ["releaseddate"], previous={"before": values})
    version_spec = WindowColumns(
        PERIOD_KEYS,
        ["releaseddate"],
        running={"version_no": F.lit(1)},
        following={"valid_to": F.col("releaseddate")},
    )

    def assign_version_numbers(df: DataFrame, add_columns: AddColumns) -> DataFrame:
        releases_df = add_columns(
            get_latest_versions(df, (*PERIOD_KEYS, "releaseddate"), value_cols),
            lag_spec,
        )
        return add_columns(
            releases_df.filter(~values.eqNullSafe(F.col("before"))).drop("before"),
            version_spec,
        )

    valid_df = feed.filter(all_not_null(*PERIOD_KEYS, "releaseddate")).select(
        *PERIOD_KEYS, *VERSION_COLUMNS
    )
    return apply_per_group(valid_df, PERIOD_KEYS, assign_version_numbers).select(
        *PERIOD_KEYS,
        F.col("version_no").cast("int"),
        *value_cols,
        F.col("releaseddate").alias("valid_from"),
        "valid_to",
    )
