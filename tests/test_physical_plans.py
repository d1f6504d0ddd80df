"""Tests for physical plan properties needed at scale: few shuffles, pruned scans and no unbounded broadcasts."""

import re

import pytest
from quartercast.plans import backtests, conversion, day_series, forecasts, quality
from tests.support import days, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        conversion.period_spans,
        conversion.feed_with_day_rows,
        conversion.spliced_cadence_expansion,
        forecasts.mid_quarter_report,
        forecasts.quarter_totals,
        forecasts.seasonal_curve,
        forecasts.matching_quarter_forecast,
        forecasts.calendar_day_forecast,
        backtests.backtest_accuracy,
        day_series.day_gap_fill,
        day_series.qtd_year_over_year,
        day_series.shock_days,
        quality.cross_cadence_reconciliation,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_one_shuffle_and_no_joins_or_python_udfs(spark, sample_tables, query):
    plan = get_physical_plan(query(spark, sample_tables))
    assert plan.count("Exchange ") == 1
    assert not re.search("Join|Python|SinglePartition", plan)


def test_periods_are_shuffled_before_exploding_to_days(spark, sample_tables):
    plan = get_physical_plan(forecasts.mid_quarter_report(spark, sample_tables))
    assert plan.index("Generate explode") < plan.index("Exchange ")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = get_physical_plan(backtests.backtest_accuracy(spark, sample_tables))
    assert "EqualTo(duration,Day)" in plan
    assert (
        "struct<ticker:string,indexname:string,duration:string,periodend:date,value:double>"
        in plan
    )
