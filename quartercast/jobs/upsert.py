"""Upserts that keep the latest version of each period in a stored feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.operators.versions import (
    ALL_VERSION_COLUMNS,
    get_latest_by_series,
    get_newer_versions,
)
from quartercast.schemas import FEED_SCHEMA, PERIOD_KEYS, STRING, build_schema
from quartercast.sources.store import Store, Table

STORED_FEED = Table(
    "feed",
    build_schema(*FEED_SCHEMA, outcome=STRING),
    PERIOD_KEYS,
    dated_by="periodend",
)


def upsert_latest(
    store: Store, table: Table, updates: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Upsert and return the rows of ``updates`` that are new or supersede the stored version."""
    if not store.has(table):
        return store.upsert(
            table, get_latest_by_series(updates, table.key, version_columns)
        )
    existing = store.lookup(table, updates.select(*table.key))
    return store.upsert(
        table, get_newer_versions(updates, existing, table.key, version_columns)
    )


def upsert_feed(feed: DataFrame, updates: DataFrame, location: str) -> DataFrame:
    """Merge ``updates`` into the feed stored at ``location``, initializing it from ``feed`` if it does not exist.

    ``outcome`` records each period's status relative to the initial load: 'kept', 'updated' or 'inserted'.
    Stale versions and replayed updates are ignored regardless of when they arrive.
    """
    store = Store(feed.sparkSession, location)
    if not store.has(STORED_FEED):
        initial_rows = get_latest_by_series(
            feed.filter(all_not_null(*PERIOD_KEYS)), PERIOD_KEYS, ALL_VERSION_COLUMNS
        )
        store.upsert(STORED_FEED, initial_rows.withColumn("outcome", F.lit("kept")))
        store.commit()

    valid_updates = updates.filter(all_not_null(*PERIOD_KEYS))
    newer_rows = get_newer_versions(
        valid_updates,
        store.lookup(STORED_FEED, valid_updates.select(*PERIOD_KEYS)),
        PERIOD_KEYS,
        ALL_VERSION_COLUMNS,
    )
    outcome = F.when(F.col("replaced.outcome") != "inserted", "updated").otherwise(
        "inserted"
    )
    store.upsert(STORED_FEED, newer_rows.withColumn("outcome", outcome))
    store.commit()
    return store.read(STORED_FEED)
