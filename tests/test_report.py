"""Tests for the mid-quarter report and forecast timeline using small, hand-computed examples."""

from datetime import date

import pytest

from quartercast.operators.expansion import expand_to_days
from quartercast.operators.forecast_variants import (
    matching_quarter_forecast,
    smoothed_run_rate_forecast,
)
from tests.support import assert_same_rows, days, make_df

RUN_RATE = 90 / 61 * 91


def test_same_quarter_forecast_ignores_future_data(spark):
    history = days("2022-01-01", "2024-03-01", lambda day: float(day.day))

    def compute_forecast(rows: list[dict]):
        forecasts_df = matching_quarter_forecast(make_df(spark, rows)).filter(
            "quarter_start = '2024-01-01'"
        )
        return forecasts_df.select(
            "history_quarters", "simple_forecast", "hybrid_forecast"
        ).first()

    baseline = compute_forecast(history)
    assert baseline.history_quarters == 2
    assert (
        compute_forecast(history + days("2024-03-02", "2025-06-30", 1000.0)) == baseline
    )


def test_exponential_smoothing_is_numerically_stable_over_long_history(spark):
    rows = days("2000-01-01", "2019-12-31", lambda day: float(day.toordinal() % 17 - 3))
    level, expected = rows[0]["value"], {}
    for row in rows:
        level = expected[row["periodend"]] = 0.1 * row["value"] + 0.9 * level
    result_df = smoothed_run_rate_forecast(make_df(spark, rows)).select(
        "periodend", "level"
    )
    assert_same_rows(result_df, expected.items())
    assert max(expected) == date(2019, 12, 31)
