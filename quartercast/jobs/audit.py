"""Audit new daily rows before they replace published rows.

A series is held back if its update would lose history or restate a completed quarter. Its published rows stay
unchanged and its candidate rows are stored for review. Only series affected by an update are read. All tables
are updated in one atomic commit, so a failed run leaves them intact, and reruns are idempotent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import dates
from quartercast.functions.columns import all_not_null
from quartercast.jobs.refresh import DAILY_VALUES_SCHEMA, PERIODS, merged_series
from quartercast.jobs.upsert import upsert_latest
from quartercast.operators.expansion import build_spans, spread_evenly
from quartercast.operators.partitioning import repartition_by_series
from quartercast.operators.versions import VERSION_COLUMNS
from quartercast.schemas import (
    BIGINT,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    get_feed_fields,
    build_schema,
)
from quartercast.sources.scratch import cached
from quartercast.sources.store import TOMBSTONE_COLUMN, Store, Table

# A completed quarter counts as restated if its total changes by more than half a cent plus this fraction of it.
QUARTER_TOLERANCE = 0.02
_ROUNDING_TOLERANCE = 0.005

PUBLISHED_DAYS = Table("published_days", DAILY_VALUES_SCHEMA, SERIES_DAY_KEYS)
HELD_DAYS = Table("held_days", DAILY_VALUES_SCHEMA, SERIES_DAY_KEYS)
HELD_SERIES = Table(
    "held_series",
    build_schema(
        *get_feed_fields(*SERIES_KEYS), lost_days=BIGINT, moved_quarters=BIGINT
    ),
    SERIES_KEYS,
)
EMPTIED_SERIES = Table(
    "emptied_series", build_schema(*get_feed_fields(*SERIES_KEYS)), SERIES_KEYS
)


def publish_audited(
    feed: DataFrame,
    updates: DataFrame,
    store_path: str,
    tolerance: float = QUARTER_TOLERANCE,
) -> DataFrame:
    """Audit and publish ``updates``, and return the ``audit_summary``. A new store is initialized from ``feed``."""
    store = Store(feed.sparkSession, store_path)
    store.require(day_table=PUBLISHED_DAYS.name)
    if not store.has(PUBLISHED_DAYS):
        periods_df = upsert_latest(
            store, PERIODS, feed.filter(all_not_null(*SERIES_KEYS)), VERSION_COLUMNS
        )
        store.upsert(
            PUBLISHED_DAYS,
            spread_evenly(
                build_spans(repartition_by_series(periods_df, fans_out=True))
            ),
        )
        store.commit()

    valid_updates_df = updates.filter(all_not_null(*SERIES_KEYS))
    published_df, held_df = (
        store.lookup(table, valid_updates_df.select(*SERIES_KEYS))
        for table in (PUBLISHED_DAYS, HELD_DAYS)
    )
    with merged_series(store, PERIODS, valid_updates_df, VERSION_COLUMNS) as merged_df:
        candidate_df = spread_evenly(build_spans(merged_df.filter("is_latest")))
        with cached(
            _add_audit_columns(
                _align_daily_versions(old=published_df, new=candidate_df, held=held_df),
                tolerance,
            )
        ) as audited_df:
            _write_audit_results(store, audited_df)
    store.commit()
    return audit_summary(store)


def audit_summary(store: Store) -> DataFrame:
    """Return the audit status, hold reasons and published row statistics for each series that has or had daily rows."""
    aggregations = (
        F.count("*").alias("day_rows"),
        F.max("periodend").alias("last_day"),
        F.sum("value").alias("value_total"),
    )
    published_stats_df = (
        store.read(PUBLISHED_DAYS).groupBy(*SERIES_KEYS).agg(*aggregations)
    )
    series_df = published_stats_df.join(
        store.read(EMPTIED_SERIES), list(SERIES_KEYS), "full"
    )
    status = (
        F.when(F.isnull("lost_days"), "published").otherwise("held").alias("status")
    )
    return (
        series_df.join(store.read(HELD_SERIES), list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            status,
            "lost_days",
            "moved_quarters",
            "day_rows",
            "last_day",
            "value_total"
        )
        .fillna(0, ["lost_days", "moved_quarters", "day_rows"])
    )


def _align_daily_versions(**versions: DataFrame) -> DataFrame:
    """Return one row per series and day, with a struct of values per version (null if that version lacks the day)."""
    union_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("side", F.lit(name)) for name, df in versions.items()),
    )

    def build_version_struct(name: str) -> Column:
        matches_version = F.col("side") == name
        fields = (
            F.max(F.when(matches_version, F.col(column))).alias(column)
            for column in ("value", "cumulativevalue")
        )
        return F.when(F.bool_or(matches_version), F.struct(*fields)).alias(name)

    return (
        repartition_by_series(union_df)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*map(build_version_struct, versions))
    )


def _add_audit_columns(aligned_df: DataFrame, tolerance: float) -> DataFrame:
    """Add per-series ``lost_days`` and ``moved_quarters`` counts, and set ``is_held`` if either is positive."""
    old_value = F.col("old.value")
    new_value = F.col("new.value")
    quarter_start = dates.quarter_start("periodend")
    series_window = Window.partitionBy(*SERIES_KEYS)
    quarter_window = Window.partitionBy(*SERIES_KEYS, quarter_start)
    old_total = F.sum(old_value).over(quarter_window)
    new_total = F.sum(F.coalesce(new_value, F.lit(0.0))).over(quarter_window)
    is_complete = F.count(old_value).over(quarter_window) == dates.days_in_quarter(
        "periodend"
    )
    is_restated = is_complete & (
        F.abs(new_total - old_total)
        > _ROUNDING_TOLERANCE + tolerance * F.abs(old_total)
    )
    count_columns = {
        "lost_days": F.count_if(old_value.isNotNull() & new_value.isNull()).over(
            series_window
        ),
        "moved_quarters": F.count_if(
            F.col("has_moved") & (F.col("periodend") == quarter_start)
        ).over(series_window),
    }
    with_counts_df = aligned_df.withColumn("has_moved", is_restated).withColumns(
        count_columns
    )
    return with_counts_df.withColumn(
        "is_held", F.col("lost_days") + F.col("moved_quarters") > 0
    )


def _write_audit_results(store: Store, audited_df: DataFrame) -> None:
    is_held = F.col("is_held")
    new_values = F.col("new")
    published_values = F.when(is_held, F.col("old")).otherwise(new_values)
    for table, previous_column, target_values in (
        (PUBLISHED_DAYS, "old", published_values),
        (HELD_DAYS, "held", F.when(is_held, new_values)),
    ):
        changed_df = audited_df.filter(
            ~target_values.eqNullSafe(F.col(previous_column))
        ).select(*SERIES_DAY_KEYS, target_values.alias("day"))
        store.upsert(
            table,
            repartition_by_series(
                changed_df.select(
                    *SERIES_DAY_KEYS, "day.*", F.isnull("day").alias(TOMBSTONE_COLUMN)
                )
            ),
        )
    series_status_df = audited_df.groupBy(*HELD_SERIES.schema.names, is_held).agg(
        F.count(published_values).alias("day_rows")
    )
    store.upsert(HELD_SERIES, series_status_df.withColumn(TOMBSTONE_COLUMN, ~is_held))
    store.upsert(
        EMPTIED_SERIES,
        series_status_df.withColumn(TOMBSTONE_COLUMN, F.col("day_rows") > 0),
    )
