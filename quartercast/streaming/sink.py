"""Exactly-once delivery of micro-batches into stored tables.

Each streaming job returns a ``DataStreamWriter``, so the caller picks the trigger: ``run_available_now`` for a
scheduled run, or ``run_at_interval``. Arbitrarily late rows are accepted, so a watermark cannot expire state;
history is therefore kept in tables that each batch looks up by key.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quartercast.sources.filesystem import read_text
from quartercast.sources.store import Store, Table


def open_store(spark: SparkSession, location: str, table: Table) -> Store:
    """Open and validate the store for the stream that maintains ``table``.

    Batch IDs are only meaningful within one job and checkpoint. The store is rejected if another stream has written
    to it, or if its checkpoint has been lost or replaced, because new batches would be mistaken for replays.
    """
    store = Store(spark, location)
    store.require(stream=table.name)
    checkpoint_id = json.loads(
        read_text(spark, f"{location}/checkpoint/metadata") or "{}"
    ).get("id")
    if checkpoint_id or "checkpoint" in store.settings:
        store.require(checkpoint=checkpoint_id or "a new one")
    return store


def write_to_store(
    stream_df: DataFrame,
    location: str,
    table: Table,
    process_batch: Callable[[Store, DataFrame], object],
) -> DataStreamWriter:
    """Apply each batch to ``table`` and its auxiliary tables at ``location``, and commit them with the batch ID.

    Writes are idempotent: a committed batch that Spark replays after a restart is recognised by its ID and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream runs in a cloned session, so this setting does not affect the caller's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
        )
        store = open_store(batch_df.sparkSession, location, table)
        if batch_id > store.last_batch:
            process_batch(store, batch_df)
            store.commit(batch_id)

    open_store(stream_df.sparkSession, location, table)
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{location}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_at_interval(writer: DataStreamWriter, interval: str) -> None:
    """Poll for new input at an interval such as '5 minutes', until the application is stopped."""
    writer.trigger(processingTime=interval).start().awaitTermination()
