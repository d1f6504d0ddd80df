"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quartercast.jobs import audit, backfill, daily, intake, refresh, stages, upsert
from quartercast.operators.expansion import expand_to_days
from quartercast.schemas import PERIOD_KEYS
from quartercast.sources.store import Store
from quartercast.sources.tables import read_table
from tests.support import (
    FIRST_QUARTER,
    assert_same_rows,
    days,
    make_df,
    make_period_row,
    stop_at_commit,
)

UPPER_CASE_FEED = """VALUE,TICKER,INDEXNAME,DURATION,PERIODEND,CUMULATIVEVALUE,SOURCE
0,A,I,Month,2024-01-01,100,x
31,A,I,Month,2024-02-01,131,x
58,A,I,Month,2024-03-01,189,x
31,A,I,Month,2024-04-01,220,x
"""
OTHER_SERIES = [row | {"ticker": "B"} for row in FIRST_QUARTER]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "feed.csv").write_text(UPPER_CASE_FEED)
    return str(tmp_path / "feed.csv")


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_rejects_output_path_containing_input(spark, tmp_path, source):
    with pytest.raises(ValueError, match="must not overlap"):
        daily.run_daily(spark, source, str(tmp_path))
    assert Path(source).exists()


def test_completed_daily_stage_is_reused_only_if_input_is_unchanged(
    spark, tmp_path, source
):
    paths = (source, str(tmp_path / "days"), str(tmp_path / "report"))
    stages.run_stages(spark, *paths, stage="daily")
    daily_mtimes = get_file_mtimes(tmp_path / "days")
    assert stages.run_stages(spark, *paths).first().ORIGINAL_VALUE == 120
    assert get_file_mtimes(tmp_path / "days") == daily_mtimes

    Path(source).write_text(UPPER_CASE_FEED.replace("58,", "158,"))
    assert stages.run_stages(spark, *paths).first().ORIGINAL_VALUE == pytest.approx(220)


def test_daily_stage_reruns_when_part_file_is_missing(spark, tmp_path, source):
    paths = (source, str(tmp_path / "days"), str(tmp_path / "report"))
    stages.run_stages(spark, *paths, stage="daily")
    max(
        (tmp_path / "days").glob("part-*"),
        key=lambda part_file: part_file.stat().st_size,
    ).unlink()
    with pytest.raises(stages.UnfinishedStageError):
        stages.run_stages(spark, *paths, stage="quarterly")
    assert stages.run_stages(spark, *paths).first().ORIGINAL_VALUE == 120


def test_validation_quarantines_invalid_rows_and_counts_violations_per_rule(
    spark, tmp_path
):
    invalid_rows = [make_period_row("week", None, None, ticker=""), FIRST_QUARTER[0]]
    feed_df = make_df(spark, FIRST_QUARTER + invalid_rows)
    result = intake.validate_feed(feed_df, str(tmp_path / "checked"))
    assert_same_rows(result.accepted, make_df(spark, FIRST_QUARTER[1:]))
    assert_same_rows(result.accepted.union(result.quarantine.drop("problems")), feed_df)
    assert result.broken_rules == {
        "missing_key": 1,
        "unknown_duration": 1,
        "missing_date": 1,
        "missing_value": 1,
        "missing_cumulative": 1,
        "repeated_period": 2,
    }


def test_repeated_ingestion_stores_each_line_exactly_once(
    spark, tmp_path, messy_tables
):
    files_df, lines_df = (
        read_table(spark, messy_tables, name) for name in ("feed_files", "feed_lines")
    )
    intake.ingest_deliveries(files_df, lines_df, str(tmp_path / "lines"))
    result = intake.ingest_deliveries(files_df, lines_df, str(tmp_path / "lines"))
    line_keys = ["file_id", "line_no"]
    assert_same_rows(
        result.accepted.select(line_keys).union(result.quarantine.select(line_keys)),
        lines_df.select(line_keys),
    )
    reasons = {row.reason for row in result.quarantine.collect()}
    assert reasons == {"no_file", "empty_line", "repeated_header", "broken_quoting"}


def test_backfill_is_idempotent_and_overwrites_only_target_partition(spark, tmp_path):
    feed_df = make_df(
        spark, [*FIRST_QUARTER, make_period_row("Month", "2024-05-01", 30.0)]
    )
    released_at = datetime(2024, 6, 1)
    updates_df = make_df(
        spark,
        [
            make_period_row("Month", end, 62.0, releaseddate=released_at)
            for end in ("2024-04-01", "2024-05-01")
        ],
    )
    output_path = tmp_path / "days"

    def run_backfill() -> list:
        daily_df = backfill.backfill_quarter(
            feed_df, updates_df, str(output_path), date(2024, 4, 1)
        )
        return (
            backfill.summarize_quarters(daily_df)
            .select("quarter_start", "day_rows", "quarter_total")
            .collect()
        )

    expected = [(date(2024, 1, 1), 91, 120.0), (date(2024, 4, 1), 30, 62.0)]
    assert_same_rows(run_backfill(), expected)
    q1_mtimes = get_file_mtimes(output_path / "quarter_start=2024-01-01")
    assert_same_rows(run_backfill(), expected)
    assert (
        q1_mtimes
        and get_file_mtimes(output_path / "quarter_start=2024-01-01") == q1_mtimes
    )


def test_failed_backfill_leaves_published_partition_readable(
    spark, tmp_path, monkeypatch
):
    feed_df = make_df(spark, FIRST_QUARTER)
    output_path = str(tmp_path / "days")
    backfill.backfill_quarter(
        feed_df, make_df(spark, []), output_path, date(2024, 1, 1)
    )
    failing_expr = F.when(
        F.day("periodend") == 20, F.raise_error("stopped by the test")
    ).otherwise(F.col("value"))
    original_spread = backfill.spread_evenly
    monkeypatch.setattr(
        backfill,
        "spread_evenly",
        lambda *args, **kwargs: original_spread(*args, **kwargs).withColumn(
            "value", failing_expr
        ),
    )
    with pytest.raises(Exception, match="stopped by the test"):
        backfill.backfill_quarter(
            feed_df, make_df(spark, []), output_path, date(2024, 1, 1)
        )
    assert spark.read.parquet(output_path).agg(
        F.count("*"), F.sum("value")
    ).first() == (91, 120)


def test_updates_failing_audit_are_held_until_corrected(spark, tmp_path):
    def make_restatement(ticker: str, value: float | None, month: int = 6) -> dict:
        return make_period_row(
            "Month",
            "2024-03-01",
            value,
            189.0,
            ticker=ticker,
            releaseddate=datetime(2024, month, 1),
        )

    feed_df = make_df(
        spark, [row | {"ticker": ticker} for row in FIRST_QUARTER for ticker in "ABCD"]
    )
    updates_df = make_df(
        spark,
        [
            make_restatement("A", 60.0),
            make_restatement("B", 87.0),
            make_restatement("C", None),
        ],
    )
    with stop_at_commit(2):
        audit.publish_audited(feed_df, updates_df, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read(audit.PUBLISHED_DAYS), expand_to_days(feed_df)
    )
    expected = [
        ("A", "published", 0, 0, 122.0),
        ("B", "held", 0, 1, 120.0),
        ("C", "held", 29, 1, 120.0),
    ]
    for _ in range(2):
        summary_df = audit.publish_audited(feed_df, updates_df, str(tmp_path)).drop(
            "indexname", "day_rows", "last_day"
        )
        assert_same_rows(summary_df, [*expected, ("D", "published", 0, 0, 120.0)])

    audit.publish_audited(
        feed_df, make_df(spark, [make_restatement("C", 58.0, month=7)]), str(tmp_path)
    )
    held_df = Store(spark, str(tmp_path)).read(audit.HELD_DAYS)
    assert_same_rows(held_df.groupBy("ticker").sum("value"), [("B", 149.0)])


def test_report_never_mixes_blend_weights(spark, tmp_path):
    feed_df = make_df(
        spark,
        [
            row | {"ticker": ticker}
            for ticker in "AB"
            for row in days("2024-01-01", "2024-03-01")
        ],
    )
    updates_df = make_df(spark, days("2024-03-02", "2024-03-02", 9.0))
    output_path = str(tmp_path)
    refresh.refresh_report(feed_df, None, output_path, weight=1.0)
    daily_mtimes = get_file_mtimes(tmp_path / refresh.REPORTED_DAYS.name)
    with stop_at_commit(1):
        refresh.reweight_report(spark, output_path, 0.0)
    columns = ("ticker", "weight", "forecast_value")
    assert_same_rows(
        Store(spark, output_path).read(refresh.REPORT).select(*columns),
        [("A", 1.0, 91.0), ("B", 1.0, 91.0)],
    )

    refresh.reweight_report(spark, output_path, 0.0)
    all_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="weight 0.0, not 1.0"):
        refresh.refresh_report(feed_df, updates_df, output_path, weight=1.0)
    assert (
        get_file_mtimes(tmp_path) == all_mtimes
        and get_file_mtimes(tmp_path / refresh.REPORTED_DAYS.name) == daily_mtimes
    )
    refreshed_df = refresh.refresh_report(feed_df, updates_df, output_path)
    assert_same_rows(
        refreshed_df.select(*columns), [("A", 0.0, 70.0), ("B", 0.0, 61.0)]
    )


def test_backfill_clears_partition_when_no_daily_rows_remain(spark, tmp_path):
    updates_df = make_df(spark, [make_period_row("Week", "2024-01-08")])
    daily_df = backfill.backfill_quarter(
        make_df(spark, FIRST_QUARTER),
        updates_df,
        str(tmp_path / "days"),
        date(2024, 1, 1),
    )
    assert daily_df.isEmpty()


def test_backfill_rejects_incomplete_table_without_modifying_it(spark, tmp_path):
    (tmp_path / "quarter_start=2023-01-01").mkdir()
    with pytest.raises(FileExistsError, match="no finished day table"):
        backfill.backfill_quarter(
            make_df(spark, FIRST_QUARTER),
            make_df(spark, []),
            str(tmp_path),
            date(2024, 1, 1),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["quarter_start=2023-01-01"]


def test_day_refresh_recovers_from_interruption_and_writes_only_affected_series(
    spark, tmp_path
):
    feed_df = make_df(spark, FIRST_QUARTER + OTHER_SERIES)
    updates_df = make_df(
        spark,
        [
            make_period_row("Week", end, 14.0, 5.0)
            for end in ("2024-03-25", "2024-04-01", "2024-04-08")
        ],
    )
    with stop_at_commit(2):
        refresh.refresh_day_table(feed_df, updates_df, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read(refresh.DERIVED_DAYS), expand_to_days(feed_df)
    )

    existing_paths = set(tmp_path.glob("derived_days/*"))
    for _ in range(2):
        assert_same_rows(
            refresh.refresh_day_table(feed_df, updates_df, str(tmp_path)),
            expand_to_days(feed_df.union(updates_df)),
        )
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.glob("derived_days/*")) - existing_paths)
    )
    assert_same_rows(written_df.select("ticker").distinct(), [("A",)])


def test_report_refresh_recovers_from_interruption_and_tracks_previous_forecasts(
    spark, tmp_path
):
    feed_df = make_df(
        spark,
        days("2024-01-01", "2024-03-31") + days("2024-01-01", "2024-03-31", ticker="B"),
    )
    updates_df = make_df(
        spark, days("2024-01-01", "2024-06-30", 2.0, releaseddate=datetime(2024, 7, 1))
    )
    with stop_at_commit(2):
        refresh.refresh_report(feed_df, updates_df, str(tmp_path))
    for _ in range(2):
        report_df = refresh.refresh_report(feed_df, updates_df, str(tmp_path))
        assert_same_rows(
            report_df.select(
                "ticker",
                F.quarter("quarter_start"),
                "original_value",
                "previous_forecast_value",
            ),
            [("A", 1, 182.0, 91.0), ("A", 2, 182.0, None), ("B", 1, 91.0, 91.0)],
        )


def test_feed_upsert_recovers_from_interruption_and_ignores_stale_versions(
    spark, tmp_path
):
    old_release = {"releaseddate": datetime(2024, 1, 1)}
    new_release = {"releaseddate": datetime(2024, 2, 1)}
    feed_df = make_df(
        spark,
        [
            make_period_row("Week", "2024-01-01", 1.0, **old_release),
            make_period_row("Week", "2024-01-08", 2.0, **new_release),
        ],
    )
    restated_rows = [
        make_period_row("Week", "2024-01-01", None, **new_release),
        make_period_row("Week", "2024-01-08", 9.0, **old_release),
    ]
    updates_df = make_df(spark, [*restated_rows, make_period_row("Week", "2024-01-15")])
    with stop_at_commit(2):
        upsert.upsert_feed(feed_df, updates_df, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read(upsert.STORED_FEED).select(*PERIOD_KEYS),
        feed_df.select(*PERIOD_KEYS),
    )
    for _ in range(2):
        stored_df = upsert.upsert_feed(feed_df, updates_df, str(tmp_path)).select(
            F.day("periodend"), "value", "outcome"
        )
        assert_same_rows(
            stored_df, [(1, None, "updated"), (8, 2.0, "kept"), (15, 1.0, "inserted")]
        )
