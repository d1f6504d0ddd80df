"""Task count scales with feed size while task size stays bounded, and results don't depend on the task count."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from quartercast.models.remaining_days import median_score
from quartercast.operators import skew
from quartercast.operators.forecast_variants import pooled_curve_forecast
from quartercast.operators.partitioning import TASK_ROWS_SETTING
from quartercast.operators.versions import get_latest_days
from quartercast.plans.catalog import QUERIES
from quartercast.plans.learned_sql import SERIES_WEIGHT_FORECASTS
from quartercast.plans.official_sql import FORECAST_VS_OFFICIAL
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    days,
    make_df,
    get_physical_plan,
    settings,
    write_tables,
)

TASK_ROWS = 4_000
TICKERS = [f"T{i}" for i in range(120)]
DAYS = days("2023-01-01", "2024-09-30", lambda day: 10.0 + day.toordinal() % 11)
FEED_ROWS = len(TICKERS) * len(DAYS)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write synthetic tables with many equal-length series, each with one official total."""
    report_fields = {
        "quarter_end": date(2024, 3, 31),
        "published_at": datetime(2024, 5, 1, tzinfo=UTC),
    }
    return write_tables(
        tmp_path_factory.mktemp("many_series"),
        day_feed=[row | {"ticker": ticker} for ticker in TICKERS for row in DAYS],
        official_totals=[
            report_fields | {"ticker": ticker, "indexname": "I", "official_value": 1e3}
            for ticker in TICKERS
        ],
    )


@pytest.fixture
def small_tasks(spark):
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: str(TASK_ROWS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def measure_max_task_rows(spark, job_group: str, build_df) -> int:
    """Return the maximum shuffle records read by a task, across stages that read at least half the feed's row count."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    try:
        build_df().write.format("noop").mode("append").save()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def get_shuffle_read_counts(stage_id: int) -> list[int]:
        tasks = status_store.taskList(stage_id, 0, 1000)
        return [
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for i in range(tasks.size())
        ]

    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return max(
        max(counts)
        for counts in map(get_shuffle_read_counts, stage_ids)
        if sum(counts) >= FEED_ROWS / 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "smoothed_run_rate_forecast",
        "duplicate_periods",
        "remaining_days_forecast",
        "calendar_day_forecast",
        "official_benchmarked_days",
        "qtd_year_over_year",
        "shock_days",
        "blend_weight_sweep",
        "matching_quarter_forecast",
        "robust_blend_weight",
        "current_quarter_nowcast",
        "accuracy_by_day_of_quarter",
        "forecast_vs_official",
        "pooled_curve_forecast",
        "learned_blend_weight",
        "learned_weight_forecast",
        "as_released_forecast",
        "worst_forecast_misses",
        "backtest_accuracy",
        "approx_error_quantiles",
        "index_forecast_rollup",
    ],
)
def test_shuffle_rows_per_task_are_bounded(spark, tables, small_tasks, name):
    assert (
        measure_max_task_rows(spark, name, lambda: QUERIES[name](spark, tables))
        <= 2 * TASK_ROWS
    )


def test_small_feed_is_coalesced_into_few_partitions(spark, tables):
    latest_df = get_latest_days(read_table(spark, tables, "day_feed"))
    assert latest_df.select(F.spark_partition_id()).distinct().count() <= 2


def test_latest_days_do_not_depend_on_task_size(spark, tables):
    query = QUERIES["smoothed_run_rate_forecast"]
    expected = [
        tuple(row) for row in query(spark, tables).where("day(periodend) = 1").collect()
    ]
    with settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        assert_same_rows(query(spark, tables).where("day(periodend) = 1"), expected)


def test_group_exceeding_target_task_size_is_hot_regardless_of_table_size(spark):
    key = F.when(F.col("id") < 500_000, -1).otherwise(F.col("id"))
    _, hot_df = skew.split_hot_groups(
        spark.range(10_000_000).select(key.alias("key")), ["key"]
    )
    assert_same_rows(hot_df.groupBy("key").count(), [(-1, 500_000)])


def test_hot_group_slices_are_not_coalesced(spark, small_tasks):
    hot_df = spark.range(FEED_ROWS).select(
        (F.col("id") < 0).alias("key"), (F.col("id") % 2).alias("step")
    )
    numbered_df = skew.sliced_window(
        hot_df, skew.WindowColumns(["key"], ["step"], running={"position": F.lit(1)})
    )
    assert measure_max_task_rows(spark, "slices", lambda: numbered_df) <= 4 * TASK_ROWS
    assert sorted(numbered_df.toPandas().position) == list(range(1, FEED_ROWS + 1))


def test_pooled_forecast_with_many_index_names_is_partitioned_without_broadcast(
    spark, tables
):
    feed_df = read_table(spark, tables, "day_feed").withColumn(
        "indexname", F.col("ticker")
    )
    with settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        forecasts_df = pooled_curve_forecast(feed_df)
        assert "Broadcast" not in get_physical_plan(forecasts_df)
        assert forecasts_df.rdd.getNumPartitions() >= FEED_ROWS / TASK_ROWS


@pytest.fixture
def failing_broadcasts(spark):
    """Make any broadcast fail the job, while still letting Spark plan broadcasts for tables it estimates are small."""
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        yield


def test_predictions_are_scored_without_broadcast(spark, failing_broadcasts):
    actual_rows = days("2024-09-01", "2024-09-03", 10.0) + days(
        "2024-09-05", "2024-09-05", 10.0, ticker="B"
    )
    predicted_rows = [
        ("A", 2, 11.0),
        ("A", 3, 12.0),
        ("A", 3, 13.0),
        ("A", 4, 99.0),
        ("B", 2, 1.0),
        ("C", 2, 1.0),
    ]
    predictions_df = spark.createDataFrame(
        [
            (ticker, "I", date(2024, 9, day), 14.0, value)
            for ticker, day, value in predicted_rows
        ],
        "ticker string, indexname string, periodend date, run_rate double, predicted_value double",
    )
    score = median_score(
        materialize(predictions_df), make_df(spark, actual_rows), date(2024, 9, 1)
    )
    assert score == {"scored_series": 1, "median_score": 0.5}


def test_days_are_benchmarked_without_broadcast(spark, tables, failing_broadcasts):
    rescaled_df = QUERIES["official_benchmarked_days"](spark, tables).where(
        "factor != 1"
    )
    totals_df = rescaled_df.groupBy("ticker").agg(F.count("*"), F.sum("value"))
    assert_same_rows(totals_df, [(ticker, 91, 1e3) for ticker in TICKERS])


def test_forecasts_are_joined_to_official_totals_without_broadcast(
    spark, tables, failing_broadcasts
):
    assert_matches_sql(
        QUERIES["forecast_vs_official"](spark, tables), FORECAST_VS_OFFICIAL, tables
    )


def test_learned_weights_are_applied_without_broadcast(
    spark, tables, failing_broadcasts
):
    assert_matches_sql(
        QUERIES["learned_weight_forecast"](spark, tables),
        SERIES_WEIGHT_FORECASTS,
        tables,
    )
