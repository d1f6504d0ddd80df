"""Data quality checks for what the jobs assume: complete keys, no duplicates, no gaps and consistent totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import all_not_null
from quartercast.operators.cadence import CADENCES
from quartercast.operators.partitioning import (
    repartition_by_series,
    presort_by_key_and_date,
)
from quartercast.operators.skew import (
    WindowColumns,
    broadcast_if_small,
    split_hot_groups_with_count,
    with_window_columns,
)
from quartercast.operators.versions import (
    VERSION_COLUMNS,
    day_rows,
    get_latest_by_series,
)
from quartercast.schemas import DAY, PERIOD_KEYS, SERIES_KEYS, SERIES_DAY_KEYS

# Running totals are reported to the cent, so differences of up to half a cent are rounding error.
CUMULATIVE_TOLERANCE = 0.005
RECENT_DAYS = 30


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition, in the order that errors are reported."""
    ticker = F.col("ticker")
    indexname = F.col("indexname")
    duration = F.col("duration")
    return {
        "missing_key": ~all_not_null(*SERIES_KEYS) | (ticker == "") | (indexname == ""),
        "unknown_duration": duration.isNull() | ~duration.isin(DAY, *CADENCES),
        "missing_date": F.isnull("periodend"),
        "missing_value": F.isnull("value"),
        "missing_cumulative": F.isnull("cumulativevalue"),
        "repeated_period": all_not_null(*PERIOD_KEYS) & (F.col("_copies") > 1),
    }


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``problems``: a comma-separated list of the rules the row fails, or an empty string if it is valid."""
    counted_df = with_window_columns(
        feed, WindowColumns(PERIOD_KEYS, overall={"_copies": F.count("*")})
    )
    failed_rules = (
        F.when(condition, name) for name, condition in get_validation_rules().items()
    )
    return counted_df.withColumn("problems", F.concat_ws(",", *failed_rules)).drop(
        "_copies"
    )


def duplicate_periods(feed: DataFrame) -> DataFrame:
    """Find periods reported more than once. ``versions`` is 1 for identical values and higher for conflicts.

    Most periods are unique, and filtering them out with lag/lead is cheaper than grouping. Skewed series
    consist of duplicates and are grouped directly, so partial aggregation shrinks them before the shuffle.
    """
    regular_df, skewed_df, row_count = split_hot_groups_with_count(
        feed.filter(all_not_null(*PERIOD_KEYS)).select(*PERIOD_KEYS, *VERSION_COLUMNS),
        SERIES_KEYS,
    )
    regular_df = repartition_by_series(regular_df, row_count=row_count)
    cadence_keys = (*SERIES_KEYS, "duration")
    period_end = F.col("periodend")
    cadence_window = Window.partitionBy(*cadence_keys).orderBy(period_end)
    is_duplicate = (F.lag(period_end).over(cadence_window) == period_end) | (
        F.lead(period_end).over(cadence_window) == period_end
    )
    duplicates = _count_duplicates(
        presort_by_key_and_date(regular_df, cadence_keys)
        .withColumn("has_copy", is_duplicate)
        .filter("has_copy")
    )
    return (
        duplicates
        if skewed_df is None
        else duplicates.unionByName(
            _count_duplicates(skewed_df).filter(F.col("copies") > 1)
        )
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    versions = df.groupBy(*PERIOD_KEYS, "value", "cumulativevalue").agg(
        F.count("*").alias("copies"), F.max("releaseddate").alias("last_released")
    )
    return versions.groupBy(*PERIOD_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("last_released").alias("last_released"),
    )


def find_period_gaps(feed: DataFrame, ranking_df: DataFrame) -> DataFrame:
    """Find consecutive period ends that are further apart than their duration's ``max_days`` in ``ranking_df``."""
    max_days_df = broadcast_if_small(ranking_df.select("duration", "max_days"))
    previous_end = F.lag("periodend").over(
        Window.partitionBy(*SERIES_KEYS, "duration").orderBy("periodend")
    )
    span_days = F.datediff("periodend", "previous_end")
    return (
        get_latest_by_series(feed.filter(all_not_null(*PERIOD_KEYS)), PERIOD_KEYS)
        .withColumn("previous_end", previous_end)
        .join(max_days_df, "duration")
        .filter(span_days > F.col("max_days"))
        .select(
            *SERIES_KEYS,
            "duration",
            "previous_end",
            "periodend",
            span_days.alias("span_days"),
            (span_days - F.col("max_days")).alias("excess_days"),
        )
    )


def find_day_gaps(feed: DataFrame) -> DataFrame:
    """Find ranges of calendar days with no value between each series' first and last day."""
    previous_date = F.lag("periodend").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("periodend")
    )
    gaps = get_latest_by_series(day_rows(feed, "value"), SERIES_DAY_KEYS).select(
        *SERIES_KEYS,
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("periodend", 1).alias("gap_end"),
        (F.datediff("periodend", previous_date) - 1).alias("missing_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def cumulative_breaks(
    feed: DataFrame, tolerance: float = CUMULATIVE_TOLERANCE
) -> DataFrame:
    """Find periods whose running total doesn't change by their value, labelled 'reset' (to zero) or 'mismatch'."""
    value = F.col("value")
    total = F.col("cumulativevalue")
    previous_total = F.col("previous_cumulative")
    cadence_window = Window.partitionBy(*SERIES_KEYS, "duration").orderBy("periodend")
    break_type = F.when(F.abs(total - value) <= tolerance, "reset").otherwise(
        "mismatch"
    )
    return (
        get_latest_by_series(
            feed.filter(all_not_null(*PERIOD_KEYS)), PERIOD_KEYS, VERSION_COLUMNS
        )
        .withColumn("previous_cumulative", F.lag(total).over(cadence_window))
        .filter(F.abs(total - (previous_total + value)) > tolerance)
        .select(*PERIOD_KEYS, value, total, previous_total, break_type.alias("kind"))
    )


def check_freshness(feed: DataFrame) -> DataFrame:
    """Report how far each daily series lags behind the feed's latest date, along with its latest health label.

    Recent dates are encoded in an integer bitmap, so a single aggregation gives an exact distinct count.
    """
    daily_df = day_rows(feed, "value")
    latest_date = F.lit(daily_df.agg(F.max("periodend")).first()[0]).cast("date")
    age_days = F.datediff(latest_date, "periodend")
    recent_day_bit = F.when(
        age_days < RECENT_DAYS, F.call_function("shiftleft", F.lit(1), age_days)
    ).otherwise(0)
    latest_record = F.max(F.struct("periodend", "releaseddate", "indexhealth"))
    return daily_df.groupBy(*SERIES_KEYS).agg(
        latest_record["periodend"].alias("last_day"),
        F.min(age_days).alias("days_behind"),
        F.bit_count(F.bit_or(recent_day_bit)).cast("long").alias("recent_days"),
        latest_record["indexhealth"].alias("indexhealth"),
    )
