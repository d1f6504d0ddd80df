"""Tests that every query with an exact expected result matches its reference SQL."""

import pytest

from quartercast.operators.skew import HOT_GROUP_SETTING
from quartercast.plans import (
    backtests,
    backtests_sql,
    conversion,
    conversion_sql,
    day_series,
    day_series_sql,
    deliveries,
    deliveries_sql,
    forecasts,
    forecasts_sql,
    learned,
    learned_sql,
    official,
    official_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql, settings

REFERENCE_SQL_BY_QUERY = {
    conversion.daily_conversion_job: conversion_sql.DAY_ROWS,
    conversion.cumulative_chart_job: conversion_sql.CHART_POINTS,
    conversion.dry_run_summary: conversion_sql.PLANNED_ROW_COUNTS,
    conversion.feed_csv_export: conversion_sql.EXPORTED_FEED,
    conversion.finest_cadence: conversion_sql.FINEST_CADENCE,
    conversion.finest_rows: conversion_sql.FINEST_ROWS,
    conversion.finest_rows_own_ranking: conversion_sql.FINEST_ROWS_CUSTOM_RANKING,
    conversion.duration_ranking: conversion_sql.DURATION_PROFILE,
    conversion.period_spans: conversion_sql.PERIOD_SPANS,
    conversion.daily_expansion: conversion_sql.EVENLY_SPREAD_DAYS,
    conversion.daily_expansion_own_ranking: conversion_sql.DAYS_CUSTOM_RANKING,
    conversion.calendar_aligned_expansion: conversion_sql.CALENDAR_ALIGNED_DAYS,
    conversion.feed_with_day_rows: conversion_sql.FEED_WITH_DAY_ROWS,
    conversion.spliced_cadence_expansion: conversion_sql.SPLICED_DAYS,
    deliveries.csv_feed_ingest: deliveries_sql.TYPED_RECORDS,
    deliveries.extra_column_ingest: deliveries_sql.RECORDS_WITH_EXTRA_COLUMNS,
    deliveries.csv_to_daily_job: deliveries_sql.DELIVERED_DAY_ROWS,
    deliveries.csv_to_report_job: deliveries_sql.DELIVERED_REPORT,
    deliveries.csv_schema_inference: deliveries_sql.COLUMN_TYPES,
    deliveries.delivery_audit: deliveries_sql.DELIVERY_AUDIT,
    deliveries.header_drift: deliveries_sql.HEADER_DRIFT,
    forecasts.quarterly_forecast_job: forecasts_sql.DAY_FEED_REPORT,
    forecasts.forecast_timeline_job: forecasts_sql.FORECAST_TIMELINE,
    forecasts.feed_to_report_job: forecasts_sql.PERIOD_FEED_REPORT,
    forecasts.mid_quarter_report: forecasts_sql.PERIOD_FEED_REPORT,
    forecasts.quarter_totals: forecasts_sql.QUARTER_TOTALS,
    forecasts.quarter_to_date: forecasts_sql.QUARTER_TO_DATE,
    forecasts.seasonal_curve: forecasts_sql.SEASONAL_CURVE,
    forecasts.matching_quarter_forecast: forecasts_sql.SAME_QUARTER_FORECAST,
    forecasts.calendar_day_forecast: forecasts_sql.CALENDAR_DAY_FORECAST,
    forecasts.as_released_forecast: forecasts_sql.AS_RELEASED_FORECAST,
    forecasts.current_quarter_nowcast: forecasts_sql.CURRENT_QUARTER_NOWCAST,
    forecasts.custom_quarter_forecast: forecasts_sql.FISCAL_QUARTER_FORECAST,
    forecasts.pooled_curve_forecast: forecasts_sql.POOLED_CURVE_FORECAST,
    forecasts.smoothed_run_rate_forecast: forecasts_sql.SMOOTHED_RUN_RATE_FORECAST,
    forecasts.forecast_error_bands: forecasts_sql.ERROR_BANDS,
    backtests.backtest_accuracy: backtests_sql.ACCURACY_BY_SERIES,
    backtests.accuracy_by_day_of_quarter: backtests_sql.ACCURACY_BY_DAY_OF_QUARTER,
    backtests.forecast_settling_day: backtests_sql.CONVERGENCE_DAYS,
    backtests.blend_weight_sweep: backtests_sql.BLEND_WEIGHT_SWEEP,
    backtests.worst_forecast_misses: backtests_sql.LARGEST_FORECAST_ERRORS,
    backtests.index_forecast_rollup: backtests_sql.INDEX_ROLLUP,
    backtests.seasonal_stability: backtests_sql.SEASONAL_STABILITY,
    backtests.even_spread_error: backtests_sql.EVEN_SPREAD_ERROR,
    quality.feed_row_validation: quality_sql.QUARANTINED_ROWS,
    quality.duplicate_periods: quality_sql.DUPLICATE_PERIODS,
    quality.cumulative_breaks: quality_sql.CUMULATIVE_BREAKS,
    quality.cumulative_reset_repair: quality_sql.TOTALS_WITHOUT_RESETS,
    quality.label_variants: quality_sql.LABEL_VARIANTS,
    quality.period_end_conventions: quality_sql.PERIOD_END_CONVENTIONS,
    quality.period_gaps: quality_sql.PERIOD_GAPS,
    quality.day_gaps: quality_sql.DAY_GAPS,
    quality.cadence_coverage: quality_sql.CADENCE_COVERAGE,
    quality.cross_cadence_reconciliation: quality_sql.CADENCE_RECONCILIATION,
    quality.feed_freshness: quality_sql.FRESHNESS,
    day_series.day_gap_fill: day_series_sql.GAP_FREE_DAYS,
    day_series.day_to_period_rollup: day_series_sql.PERIOD_ROLLUP,
    day_series.qtd_year_over_year: day_series_sql.YEAR_OVER_YEAR,
    day_series.shock_days: day_series_sql.SHOCK_DAYS,
    official.official_total_reconciliation: official_sql.OFFICIAL_RECONCILIATION,
    official.official_benchmarked_days: official_sql.BENCHMARKED_DAYS,
    official.official_total_calibration: official_sql.OFFICIAL_CALIBRATION,
    official.forecast_vs_official: official_sql.FORECAST_VS_OFFICIAL,
    upkeep.daily_refresh_job: upkeep_sql.REFRESHED_DAYS,
    upkeep.report_refresh_job: upkeep_sql.REFRESHED_REPORT,
    upkeep.report_reweight_job: upkeep_sql.REWEIGHTED_REPORT,
    upkeep.audited_publish_job: upkeep_sql.AUDITED_SERIES,
    upkeep.period_feed_upsert: upkeep_sql.UPSERTED_FEED,
    upkeep.quarter_backfill: upkeep_sql.BACKFILLED_QUARTERS,
    upkeep.restatement_history: upkeep_sql.RESTATEMENT_HISTORY,
    learned.learned_blend_weight: learned_sql.SERIES_BLEND_WEIGHTS,
    learned.learned_weight_forecast: learned_sql.SERIES_WEIGHT_FORECASTS,
    learned.weekday_weighted_expansion: learned_sql.WEEKDAY_WEIGHTED_DAYS,
    streams.stream_csv_ingest: streams_sql.INGEST_SUMMARY,
    streams.stream_day_upsert: streams_sql.LATEST_DAYS,
    streams.stream_daily_expansion: streams_sql.DERIVED_DAYS,
    streams.stream_quarter_to_date: streams_sql.RUNNING_TOTALS,
    streams.stream_hybrid_nowcast: streams_sql.NOWCASTS,
    streams.stream_mid_quarter_report: streams_sql.PUBLISHED_ESTIMATES,
    streams.stream_arrival_monitor: streams_sql.ARRIVALS,
    streams.stream_series_silences: streams_sql.ARRIVAL_GAPS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_tables, query):
    assert_matches_sql(
        query(spark, sample_tables), REFERENCE_SQL_BY_QUERY[query], sample_tables
    )


@parametrize_queries
def test_matches_sql_on_messy_tables_with_skew_no_auto_broadcast_and_non_utc_time_zone(
    spark, messy_tables, query
):
    stress_conf = {
        HOT_GROUP_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, stress_conf):
        assert_matches_sql(
            query(spark, messy_tables), REFERENCE_SQL_BY_QUERY[query], messy_tables
        )
