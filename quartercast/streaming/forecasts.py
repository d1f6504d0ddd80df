"""Streaming jobs that update forecasts incrementally, or publish them once, as daily records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DataType

from quartercast.functions import dates
from quartercast.functions.forecasts import run_rate_forecast
from quartercast.jobs.refresh import resolve_weight
from quartercast.jobs.upsert import upsert_latest
from quartercast.operators.progress import (
    with_calendar_quarter,
    with_forecasts,
    with_quarter_to_date,
)
from quartercast.operators.skew import skew_aware_join
from quartercast.operators.versions import (
    VALUE_VERSION_COLUMNS,
    day_rows,
    get_latest_days,
    get_latest_versions,
)
from quartercast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SERIES_KEYS,
    SERIES_QUARTER_KEYS,
    TIMESTAMP,
    get_feed_fields,
    build_schema,
)
from quartercast.sources.scratch import cached
from quartercast.sources.store import Store, Table
from quartercast.streaming.sink import write_to_store, open_store


def _define_quarterly_table(name: str, *extra_keys: str, **columns: DataType) -> Table:
    schema = build_schema(*get_feed_fields(*SERIES_KEYS), quarter_start=DATE, **columns)
    return Table(
        name, schema, (*SERIES_QUARTER_KEYS, *extra_keys), dated_by="quarter_start"
    )


QUARTER_DAYS = _define_quarterly_table(
    "quarter_days", "periodend", periodend=DATE, releaseddate=TIMESTAMP, value=DOUBLE
)
RUNNING_TOTALS = _define_quarterly_table(
    "running_totals",
    day_rows=BIGINT,
    last_day=DATE,
    quarter_to_date_value=DOUBLE,
    simple_forecast=DOUBLE,
)
NOWCASTS = _define_quarterly_table(
    "nowcasts",
    as_of_date=DATE,
    day_of_quarter=INT,
    quarter_to_date_value=DOUBLE,
    hybrid_forecast=DOUBLE,
)
ESTIMATES = _define_quarterly_table(
    "estimates",
    update_id=BIGINT,
    as_of_date=DATE,
    known_days=BIGINT,
    quarter_to_date_value=DOUBLE,
    simple_forecast=DOUBLE,
)
CURVES = Table(
    "curves",
    build_schema(
        *get_feed_fields(*SERIES_KEYS), last_day=DATE, curve=ArrayType(DOUBLE)
    ),
    SERIES_KEYS,
)


def _with_quarter_start(daily_df: DataFrame, *columns: str) -> DataFrame:
    return daily_df.select(
        *SERIES_KEYS,
        dates.quarter_start("periodend").alias("quarter_start"),
        "periodend",
        *columns
    )


def quarter_to_date_stream(feed: DataFrame, location: str) -> DataStreamWriter:
    """Update ``RUNNING_TOTALS`` by adding each batch's sums to the stored totals. Uses no Spark streaming state."""
    forecast = run_rate_forecast(
        "quarter_to_date_value", "day_rows", dates.days_in_quarter("quarter_start")
    )

    def aggregate_totals(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy(*SERIES_QUARTER_KEYS).agg(
            F.sum("day_rows").alias("day_rows"),
            F.max("last_day").alias("last_day"),
            F.sum("quarter_to_date_value").alias("quarter_to_date_value"),
        )
        return totals_df.withColumn("simple_forecast", forecast)

    def upsert_totals(store: Store, batch_df: DataFrame) -> None:
        stored_df = store.lookup(RUNNING_TOTALS, batch_df.select(*SERIES_QUARTER_KEYS))
        totals_df = aggregate_totals(
            batch_df.unionByName(stored_df.select(*batch_df.columns))
        )
        store.upsert(RUNNING_TOTALS, totals_df.hint("rebalance", "quarter_start"))

    daily_df = _with_quarter_start(day_rows(feed), "value").withColumn(
        "day_rows", F.lit(1)
    )
    daily_df = daily_df.withColumnsRenamed(
        {"periodend": "last_day", "value": "quarter_to_date_value"}
    )
    return write_to_store(daily_df, location, RUNNING_TOTALS, upsert_totals)


def _compute_seasonal_curves(history: DataFrame) -> DataFrame:
    """Return each series' last day and its seasonal curve, an array of at most 92 cumulative proportions."""
    curve_points_df = (
        with_quarter_to_date(
            with_calendar_quarter(get_latest_days(history)), ["periodend"]
        )
        .groupBy(*SERIES_KEYS, "day_of_quarter")
        .agg(
            F.avg("quarter_proportion").alias("share"),
            F.max("periodend").alias("last_day"),
        )
    )
    curve = F.sort_array(F.collect_list(F.struct("day_of_quarter", "share")))["share"]
    return curve_points_df.groupBy(*SERIES_KEYS).agg(
        F.max("last_day").alias("last_day"), curve.alias("curve")
    )


def nowcast_stream(
    updates: DataFrame, history: DataFrame, location: str, weight: float | None = None
) -> DataStreamWriter:
    """Update ``NOWCASTS`` for the quarters that begin after a series' ``history`` ends.

    Seasonal curves are computed from ``history`` on the first run and stay fixed. A correction overwrites that day's
    value. The blend ``weight`` is also persisted on the first run; later runs may omit it but cannot change it.
    """
    initial_store = open_store(history.sparkSession, location, NOWCASTS)
    weight = resolve_weight(initial_store, weight)
    if not initial_store.has(CURVES):
        initial_store.upsert(CURVES, _compute_seasonal_curves(history))
        initial_store.commit()

    def upsert_nowcasts(store: Store, batch_df: DataFrame) -> None:
        changed_df = upsert_latest(store, QUARTER_DAYS, batch_df, VALUE_VERSION_COLUMNS)
        progress_df = (
            store.lookup(QUARTER_DAYS, changed_df.select(*SERIES_QUARTER_KEYS))
            .groupBy(*SERIES_QUARTER_KEYS)
            .agg(
                dates.days_in_quarter("quarter_start").alias("days_in_quarter"),
                F.max("periodend").alias("as_of_date"),
                F.count("*").cast("int").alias("day_of_quarter"),
                F.sum("value").alias("quarter_to_date_value"),
            )
            .join(
                store.lookup(CURVES, changed_df.select(*SERIES_KEYS)),
                list(SERIES_KEYS),
                "left",
            )
            .filter(F.isnull("last_day") | (F.col("quarter_start") > F.col("last_day")))
            .withColumn("avg_cum_prop", F.try_element_at("curve", "day_of_quarter"))
        )
        store.upsert(NOWCASTS, with_forecasts(progress_df, weight))

    return write_to_store(
        _with_quarter_start(day_rows(updates, "value"), *VALUE_VERSION_COLUMNS),
        location,
        NOWCASTS,
        upsert_nowcasts,
    )


def _compute_run_rate_estimates(as_of_df: DataFrame) -> DataFrame:
    """Compute the run-rate forecast per series and quarter from the rows available when its ``trigger`` arrived."""
    return (
        get_latest_versions(
            as_of_df,
            [*SERIES_QUARTER_KEYS, "trigger", "periodend"],
            VALUE_VERSION_COLUMNS,
        )
        .groupBy(
            *SERIES_QUARTER_KEYS,
            F.col("trigger.update_id"),
            F.col("trigger.periodend").alias("as_of_date")
        )
        .agg(
            F.count("*").alias("known_days"),
            F.sum("value").alias("quarter_to_date_value"),
            (F.avg("value") * dates.days_in_quarter("quarter_start")).alias(
                "simple_forecast"
            ),
        )
    )


def mid_quarter_stream(updates: DataFrame, location: str) -> DataStreamWriter:
    """Insert an immutable run-rate estimate into ``ESTIMATES`` when the first row of a quarter's third month arrives.

    The estimate uses the rows that had arrived by then. Batches must be in arrival order; rows within a
    batch may be in any order.
    """
    quarter_keys = list(SERIES_QUARTER_KEYS)
    arrival_order = F.struct("arrived_at", "update_id", "periodend")

    def publish_estimates(store: Store, batch_df: DataFrame) -> None:
        third_month_df = batch_df.filter(dates.in_third_month("periodend"))
        candidate_keys_df = third_month_df.select(*quarter_keys)
        triggers_df = (
            third_month_df.groupBy(*quarter_keys)
            .agg(F.min(arrival_order).alias("trigger"))
            .join(store.lookup(ESTIMATES, candidate_keys_df), quarter_keys, "left_anti")
        )
        with cached(triggers_df):
            stored_df = store.lookup(
                QUARTER_DAYS, triggers_df.select(*quarter_keys)
            ).join(triggers_df, quarter_keys)
            up_to_trigger_df = skew_aware_join(
                batch_df, triggers_df, quarter_keys
            ).filter(arrival_order <= F.col("trigger"))
            store.upsert(
                ESTIMATES,
                _compute_run_rate_estimates(
                    stored_df.unionByName(up_to_trigger_df.select(*stored_df.columns))
                ),
            )
        upsert_latest(store, QUARTER_DAYS, batch_df, VALUE_VERSION_COLUMNS)

    daily_df = _with_quarter_start(
        day_rows(updates, "value"), *VALUE_VERSION_COLUMNS, "arrived_at", "update_id"
    )
    return write_to_store(daily_df, location, ESTIMATES, publish_estimates)
