"""Incremental refresh of the daily and quarterly job outputs.

Only the series affected by an update are read and recomputed. Inputs and results are committed together,
so an interrupted run can simply be retried, and applying updates is idempotent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.functions.forecasts import (
    DEFAULT_WEIGHT,
    blend_forecasts,
    validate_weight,
)
from quartercast.jobs.upsert import upsert_latest
from quartercast.operators.expansion import get_changed_days, build_spans, spread_evenly
from quartercast.operators.partitioning import repartition_by_series
from quartercast.operators.progress import (
    HistoryScope,
    compute_quarter_progress,
    with_forecasts,
)
from quartercast.operators.versions import (
    VALUE_VERSION_COLUMNS,
    VERSION_COLUMNS,
    day_rows,
    merge_versions,
)
from quartercast.schemas import (
    DATE,
    DOUBLE,
    PERIOD_KEYS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_QUARTER_KEYS,
    get_feed_fields,
    build_schema,
)
from quartercast.sources.scratch import cached
from quartercast.sources.store import TOMBSTONE_COLUMN, Store, Table

DAILY_VALUES_SCHEMA = build_schema(
    *get_feed_fields(*SERIES_DAY_KEYS, "value", "cumulativevalue")
)

PERIODS = Table(
    "periods",
    build_schema(*get_feed_fields(*PERIOD_KEYS, *VERSION_COLUMNS)),
    PERIOD_KEYS,
)
DERIVED_DAYS = Table(
    "derived_days", DAILY_VALUES_SCHEMA, SERIES_DAY_KEYS, dated_by="periodend"
)
REPORTED_DAYS = Table(
    "reported_days",
    build_schema(*get_feed_fields(*SERIES_DAY_KEYS, *VALUE_VERSION_COLUMNS)),
    SERIES_DAY_KEYS,
)
REPORT = Table(
    "report",
    build_schema(
        *get_feed_fields(*SERIES_KEYS),
        quarter_start=DATE,
        as_of_date=DATE,
        forecast_value=DOUBLE,
        original_value=DOUBLE,
        previous_forecast_value=DOUBLE,
        reweighted_forecast_value=DOUBLE,
        weight=DOUBLE,
        simple_forecast=DOUBLE,
        seasonal_forecast=DOUBLE,
    ),
    SERIES_QUARTER_KEYS,
)

_PREVIOUS_FORECAST_COLUMNS = ("previous_forecast_value", "reweighted_forecast_value")


@contextmanager
def merged_series(
    store: Store, table: Table, arrivals: DataFrame, version: Sequence[str]
) -> Iterator[DataFrame]:
    """Upsert new or updated rows from ``arrivals`` and yield the cached ``merge_versions`` result for the affected series."""
    existing = store.lookup(table, arrivals.select(*SERIES_KEYS))
    with cached(merge_versions(existing, arrivals, table.key, version)) as merged:
        # Cached partitions are never coalesced, so without the hint a small update would produce many small files.
        store.upsert(
            table, merged.filter("is_latest and not is_known").hint("rebalance")
        )
        yield merged


def apply_periods(store: Store, arrivals: DataFrame) -> None:
    """Upsert incoming periods and write only the daily rows that they insert, update or delete."""
    store.require(day_table=DERIVED_DAYS.name)
    arrivals = arrivals.filter(all_not_null(*SERIES_KEYS))
    if not store.has(PERIODS):
        periods = upsert_latest(store, PERIODS, arrivals, VERSION_COLUMNS)
        store.upsert(
            DERIVED_DAYS,
            spread_evenly(build_spans(repartition_by_series(periods, fans_out=True))),
        )
        return
    with merged_series(store, PERIODS, arrivals, VERSION_COLUMNS) as merged:
        store.upsert(
            DERIVED_DAYS,
            get_changed_days(merged)
            .withColumnRenamed("is_gone", TOMBSTONE_COLUMN)
            .hint("rebalance"),
        )


def refresh_day_table(feed: DataFrame, updates: DataFrame, location: str) -> DataFrame:
    """Apply ``updates`` to the daily table at ``location``, initializing it from ``feed`` if it does not exist."""
    store = Store(feed.sparkSession, location)
    for batch in [updates] if store.has(DERIVED_DAYS) else [feed, updates]:
        apply_periods(store, batch)
        store.commit()
    return store.read(DERIVED_DAYS)


def resolve_weight(store: Store, weight: float | None) -> float:
    """Return the stored blend weight, rejecting a conflicting ``weight``. A new store uses ``weight`` or the default."""
    weight = store.settings.get("weight", DEFAULT_WEIGHT) if weight is None else weight
    validate_weight(weight)
    store.require(weight=weight)
    return weight


def apply_daily_updates(store: Store, arrivals: DataFrame, weight: float) -> None:
    """Upsert daily rows and recompute the report for the affected series.

    Past quarters are recomputed too, because new days change the seasonal curve.
    """
    arrivals = day_rows(arrivals, "value")
    if not store.has(REPORT):
        report = _build_report(
            upsert_latest(store, REPORTED_DAYS, arrivals, VALUE_VERSION_COLUMNS), weight
        )
        store.upsert(
            REPORT,
            report.withColumns(
                dict(
                    zip(
                        _PREVIOUS_FORECAST_COLUMNS,
                        (F.col("forecast_value"), F.lit(None)),
                    )
                )
            ),
        )
        return
    previous_forecasts = store.lookup(REPORT, arrivals.select(*SERIES_KEYS)).select(
        *SERIES_QUARTER_KEYS, *_PREVIOUS_FORECAST_COLUMNS
    )
    with merged_series(store, REPORTED_DAYS, arrivals, VALUE_VERSION_COLUMNS) as merged:
        report = _build_report(merged.filter("is_latest"), weight, is_partitioned=True)
        store.upsert(
            REPORT, report.join(previous_forecasts, list(SERIES_QUARTER_KEYS), "left")
        )


def _build_report(
    days: DataFrame, weight: float, *, is_partitioned: bool = False
) -> DataFrame:
    """Build the report from daily rows. Input already partitioned by series skips the shuffle and its sizing scan."""
    snapshots = compute_quarter_progress(
        days, HistoryScope.ALL, unique_days=is_partitioned
    ).filter("is_snapshot")
    return with_forecasts(
        snapshots.withColumn("weight", F.lit(weight)), weight
    ).withColumnsRenamed(
        {
            "periodend": "as_of_date",
            "hybrid_forecast": "forecast_value",
            "quarter_total": "original_value",
        }
    )


def refresh_report(
    feed: DataFrame,
    updates: DataFrame | None,
    location: str,
    weight: float | None = None,
) -> DataFrame:
    """Apply ``updates`` to the report at ``location``, initializing it from ``feed`` if it does not exist.

    ``previous_forecast_value`` keeps the forecast from the initial load as a baseline for comparison. The blend
    ``weight`` is stored with the report; later refreshes must either omit it or pass the same value.
    """
    store = Store(feed.sparkSession, location)
    weight = resolve_weight(store, weight)
    for batch in filter(None, [updates] if store.has(REPORT) else [feed, updates]):
        apply_daily_updates(store, batch, weight)
        store.commit()
    return store.read(REPORT)


def reweight_report(spark: SparkSession, location: str, weight: float) -> DataFrame:
    """Re-blend the stored forecasts with ``weight`` and save it for later refreshes. No daily rows are read or written.

    All rows are updated in one commit. ``reweighted_forecast_value`` preserves this forecast across later refreshes.
    """
    store = Store(spark, location)
    if not store.has(REPORT):
        raise FileNotFoundError(f"no stored report at {location}")
    blended = blend_forecasts(
        F.col("simple_forecast"), F.col("seasonal_forecast"), weight
    )
    updated_columns = {
        "forecast_value": blended,
        "reweighted_forecast_value": blended,
        "weight": F.lit(weight),
    }
    store.replace(REPORT, store.read(REPORT).withColumns(updated_columns))
    store.settings["weight"] = weight
    store.commit()
    return store.read(REPORT)
