"""Streaming jobs that monitor update arrivals. They use timestamps from the rows, never processing time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quartercast.functions.columns import all_not_null
from quartercast.functions.dates import utc_date
from quartercast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DAY,
    INT,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    STRING,
    TIMESTAMP,
    get_feed_fields,
    build_schema,
)
from quartercast.sources.scratch import cached
from quartercast.sources.store import Store, Table
from quartercast.streaming.sink import write_to_store

SEEN_UPDATES = Table(
    "seen_updates",
    build_schema(arrival_day=DATE, update_id=BIGINT, ticker=STRING, delay_days=INT),
    ("arrival_day", "update_id"),
    dated_by="arrival_day",
)
ARRIVALS = Table(
    "arrivals",
    build_schema(
        ticker=STRING,
        arrival_day=DATE,
        updates=BIGINT,
        unusable=BIGINT,
        late=BIGINT,
        max_delay_days=INT,
    ),
    ("ticker", "arrival_day"),
    dated_by="arrival_day",
)
LAST_SEEN = Table(
    "last_heard",
    build_schema(*get_feed_fields(*SERIES_KEYS), micros=BIGINT, is_silent=BOOLEAN),
    SERIES_KEYS,
)
SILENCE_PERIODS = Table(
    "silences",
    build_schema(
        *get_feed_fields(*SERIES_KEYS), silent_from=TIMESTAMP, resumed_at=TIMESTAMP
    ),
    (*SERIES_KEYS, "silent_from"),
)


def arrival_stream(
    updates: DataFrame, location: str, late_after_days: int = 7
) -> DataStreamWriter:
    """Maintain total, unusable and late update counts per company and arrival day in ``ARRIVALS``.

    Redelivered updates are deduplicated no matter how late they come. They keep their original arrival time, so a
    batch is checked only against the updates seen on the same arrival days.
    """
    arrival_day = utc_date("arrived_at")
    delay = F.col("delay_days")
    is_usable = (F.col("duration") == DAY) & all_not_null(*SERIES_DAY_KEYS, "value")
    arrivals_df = updates.select(
        arrival_day.alias("arrival_day"),
        "update_id",
        "ticker",
        F.when(is_usable, F.datediff(arrival_day, "periodend")).alias("delay_days"),
    )

    def upsert_arrival_counts(store: Store, batch_df: DataFrame) -> None:
        seen_df = store.lookup(SEEN_UPDATES, batch_df.select(*SEEN_UPDATES.key))
        new_updates_df = store.upsert(
            SEEN_UPDATES,
            batch_df.distinct().join(seen_df, list(SEEN_UPDATES.key), "left_anti"),
        )
        increments_df = new_updates_df.select(
            *ARRIVALS.key,
            F.lit(1).alias("updates"),
            delay.isNull().cast("int").alias("unusable"),
            F.when(delay > late_after_days, 1).otherwise(0).alias("late"),
            delay.alias("max_delay_days"),
        )
        totals_df = (
            increments_df.unionByName(
                store.lookup(ARRIVALS, new_updates_df.select(*ARRIVALS.key))
            )
            .groupBy(*ARRIVALS.key)
            .agg(
                *(F.sum(name).alias(name) for name in ("updates", "unusable", "late")),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        store.upsert(ARRIVALS, totals_df)

    return write_to_store(arrivals_df, location, ARRIVALS, upsert_arrival_counts)


def silence_stream(
    updates: DataFrame, location: str, patience: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Open an alert in ``SILENCE_PERIODS`` when a series has no updates for longer than ``patience``.

    The alert is closed when updates resume. Batches must be in arrival order, except for redelivered rows.
    """
    timeout_micros = patience // timedelta(microseconds=1)
    arrival_micros = F.col("micros")
    arrival_window = Window.partitionBy(*SERIES_KEYS).orderBy(arrival_micros)

    def detect_silence_periods(store: Store, batch_df: DataFrame) -> None:
        latest_micros = batch_df.agg(F.max(arrival_micros)).first()[0]
        if latest_micros is None:
            return
        # No gap within a timeout-sized bucket can exceed the timeout, so only its first and last arrivals matter.
        bucket_bounds_df = (
            batch_df.filter(all_not_null(*SERIES_KEYS))
            .groupBy(
                *SERIES_KEYS,
                arrival_micros - F.pmod(arrival_micros, F.lit(timeout_micros)),
            )
            .agg(F.array(F.min(arrival_micros), F.max(arrival_micros)).alias("ends"))
            .select(*SERIES_KEYS, F.explode("ends").alias("micros"))
        )
        timed_out_df = store.read(LAST_SEEN).filter(
            ~F.col("is_silent") & (arrival_micros < latest_micros - timeout_micros)
        )
        last_seen_df = store.lookup(
            LAST_SEEN, bucket_bounds_df.select(*SERIES_KEYS)
        ).unionByName(timed_out_df)
        timeline_df = (
            bucket_bounds_df.unionByName(
                last_seen_df.select(
                    *SERIES_KEYS, arrival_micros, arrival_micros.alias("heard")
                ),
                allowMissingColumns=True,
            )
            .withColumn("heard", F.max("heard").over(Window.partitionBy(*SERIES_KEYS)))
            .filter(F.isnull("heard") | (arrival_micros >= F.col("heard")))
            .withColumn("next", F.lead(arrival_micros).over(arrival_window))
            .withColumn(
                "is_silent",
                F.coalesce("next", F.lit(latest_micros)) - arrival_micros
                > timeout_micros,
            )
        )
        with cached(timeline_df):
            timestamp_columns = {
                "silent_from": F.timestamp_micros(arrival_micros),
                "resumed_at": F.timestamp_micros("next"),
            }
            store.upsert(
                SILENCE_PERIODS,
                timeline_df.filter("is_silent").withColumns(timestamp_columns),
            )
            store.upsert(LAST_SEEN, timeline_df.filter(F.isnull("next")))

    return write_to_store(
        updates.select(*SERIES_KEYS, F.unix_micros("arrived_at").alias("micros")),
        location,
        SILENCE_PERIODS,
        detect_silence_periods,
    )
