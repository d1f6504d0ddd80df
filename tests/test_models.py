"""Tests for the forecasting models: holdout accuracy and absence of look-ahead bias."""

import itertools
import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast.jobs import learning
from quartercast.models import blend_weights, quarter_model, remaining_days, shocks
from quartercast.models.features import build_snapshot_features
from quartercast.plans import learned, shared_sql
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    days,
    connect_duckdb,
    make_df,
    make_period_row,
)

HOLDOUT_FROM = date(2024, 1, 1)
WEEKS_BEFORE_MARCH = {
    date(2024, 1, 1) + timedelta(day): (59 - day) // 7 for day in range(91)
}

SCORED_SNAPSHOTS_SQL = f"""
SELECT ticker, indexname, quarter_start, sum(value) AS total,
       avg(value) FILTER (periodend <= snapshot) * max(days_in_quarter) AS simple
FROM (SELECT *, min(periodend) FILTER (month(periodend) % 3 = 0)
                OVER (PARTITION BY ticker, indexname, quarter_start) AS snapshot FROM {shared_sql.kept_days()})
GROUP BY ticker, indexname, quarter_start
HAVING total > 0 AND simple > 0 AND min(periodend) = quarter_start AND max(periodend) = max(quarter_end)"""


@pytest.fixture(scope="module")
def outcomes(large_tables):
    with connect_duckdb(large_tables) as connection:
        scored = connection.sql(SCORED_SNAPSHOTS_SQL).df()
    error = (scored.simple / scored.total - 1).abs()
    return scored.assign(
        quarter_start=scored.quarter_start.dt.date,
        run_rate_error=error,
        is_miss=error > 0.1,
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def predictions(spark, large_tables, model_folder):
    return learning.train_quarter_model(
        read_table(spark, large_tables, "day_feed"), str(model_folder), HOLDOUT_FROM
    )


@pytest.fixture(scope="module")
def held_out(predictions, outcomes):
    return predictions.toPandas().merge(
        outcomes, on=["ticker", "indexname", "quarter_start"]
    )


def test_predicted_totals_outperform_run_rate(held_out):
    assert len(held_out) >= 500
    assert list(held_out.simple_forecast) == pytest.approx(list(held_out.simple))
    assert (
        held_out.predicted_total / held_out.total - 1
    ).abs().median() <= 0.8 * held_out.run_rate_error.median()


def test_intervals_have_80_percent_coverage_and_are_narrower_than_global_interval(
    held_out, outcomes
):
    train_outcomes = outcomes[outcomes.quarter_start < HOLDOUT_FROM]
    p10, p90 = (train_outcomes.total / train_outcomes.simple).quantile([0.1, 0.9])
    assert (
        0.7
        <= held_out.total.between(held_out.lower_bound, held_out.upper_bound).mean()
        <= 0.9
    )
    assert (
        (held_out.upper_bound - held_out.lower_bound) / held_out.simple
    ).median() < p90 - p10


def test_miss_probabilities_outperform_base_rate(held_out, outcomes):
    base_rate = outcomes[outcomes.quarter_start < HOLDOUT_FROM].is_miss.mean()
    brier_score = ((held_out.miss_probability - held_out.is_miss) ** 2).mean()
    assert brier_score <= 0.9 * ((base_rate - held_out.is_miss) ** 2).mean()


def test_reported_metrics_match_holdout_metrics(held_out, model_folder):
    metrics = json.loads((model_folder / learning.QUALITY_FILE).read_text())
    assert metrics["scored_rows"] == len(held_out)
    assert metrics["brier_score"] == pytest.approx(
        ((held_out.miss_probability - held_out.is_miss) ** 2).mean()
    )


def test_stored_model_reproduces_predictions_without_future_data(
    spark, large_tables, predictions, model_folder
):
    as_of_date = date(2024, 6, 1)
    history_df = read_table(spark, large_tables, "day_feed").where(
        F.col("periodend") <= as_of_date
    )
    rescored_df = learning.score_with_stored_model(history_df, str(model_folder))
    assert_same_rows(
        rescored_df.where(F.col("as_of_date") >= HOLDOUT_FROM),
        predictions.where(F.col("as_of_date") <= as_of_date),
    )


def test_predictions_are_finite_on_messy_series(spark, messy_tables, tmp_path):
    feed_df = read_table(spark, messy_tables, "day_feed")
    rows = learning.train_quarter_model(feed_df, str(tmp_path), HOLDOUT_FROM).collect()
    assert rows
    for row in rows:
        assert all(
            map(math.isfinite, (row.predicted_total, row.lower_bound, row.upper_bound))
        )
        assert row.lower_bound <= row.upper_bound and 0 <= row.miss_probability <= 1


def test_scoring_requires_trained_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no trained model"):
        learning.score_with_stored_model(make_df(spark, []), str(tmp_path))


def test_remaining_days_forecast_outperforms_run_rate(spark, large_tables, tmp_path):
    feed_df = read_table(spark, large_tables, "day_feed")
    predicted = learning.forecast_remaining_days(
        feed_df, str(tmp_path), date(2024, 9, 1)
    ).toArrow()
    with connect_duckdb(large_tables) as connection:
        connection.register("predicted", predicted)
        scores = connection.sql(f"""
            SELECT sum(abs(predicted_value - value)) / nullif(sum(abs(run_rate - value)), 0) AS score
            FROM predicted JOIN {shared_sql.kept_days()} USING (ticker, indexname, periodend)
            GROUP BY ticker, indexname HAVING score NOTNULL""").fetchnumpy()["score"]
    metrics = json.loads((tmp_path / learning.QUALITY_FILE).read_text())
    assert metrics == pytest.approx(
        {"scored_series": len(scores), "median_score": np.median(scores)}, abs=0.01
    )
    assert len(scores) >= 100 and np.median(scores) <= 0.8


def test_remaining_days_forecast_follows_weekly_seasonality_and_ignores_future_data(
    spark,
):
    def seasonal_value(day: date) -> float:
        return 20.0 if day.weekday() >= 5 else 10.0

    rows = [
        *days("2023-01-01", "2024-09-01", seasonal_value),
        *days("2024-09-02", "2024-09-30", 999.0),
        *days("2024-09-01", "2024-09-01", 0.0, ticker="New"),
        *days("2024-01-01", "2024-06-30", ticker="Gone"),
    ]
    predicted = remaining_days.predict_remaining_days(
        make_df(spark, rows), date(2024, 9, 1)
    ).collect()
    future = days("2024-09-02", "2024-09-30", seasonal_value) + days(
        "2024-09-02", "2024-09-30", 0.0, ticker="New"
    )
    expected = {(row["ticker"], row["periodend"]): row["value"] for row in future}
    assert {
        (row.ticker, row.periodend): row.predicted_value for row in predicted
    } == pytest.approx(expected, rel=0.02)


def test_transient_shock_is_discounted_and_level_shift_is_extrapolated(spark):
    def value_with_spike(day: date) -> float:
        return 50.0 if date(2024, 2, 2) <= day <= date(2024, 2, 8) else 10.0

    def value_with_level_shift(day: date) -> float:
        return 20.0 if day >= date(2024, 2, 2) else 10.0

    rows = [
        *days("2024-01-01", "2024-03-31", value_with_spike, ticker="Spike"),
        *days("2024-01-01", "2024-03-31", value_with_level_shift, ticker="Shift"),
        *days("2024-01-01", "2024-03-31", 0.0, ticker="Zero"),
        *days("2024-03-31", "2024-03-31", 3.0, ticker="Late"),
        *days("2024-01-01", "2024-03-31", None, ticker="Null"),
    ]
    forecasts_df = shocks.shock_adjusted_forecast(make_df(spark, rows))
    assert_same_rows(
        forecasts_df.select(
            "ticker", "passing_shock_weeks", "level_shift", "adjusted_forecast"
        ),
        [
            ("Spike", 1, None, 1190.0),
            ("Shift", 0, 1.0, 1500.0),
            ("Zero", 0, None, 0.0),
            ("Late", 0, None, 273.0),
        ],
    )


def test_detects_level_shifts_three_to_seven_weeks_old_despite_missing_week(spark):
    rows, expected = [], []
    for age, missing in itertools.product(range(3, 8), [None, *range(8)]):
        values = {
            day: 20.0 if week < age else 10.0
            for day, week in WEEKS_BEFORE_MARCH.items()
            if week != missing
        }
        rows += [
            make_period_row("Day", day, value, ticker=f"{age} {missing}")
            for day, value in values.items()
        ]
        expected.append((f"{age} {missing}", 0, 1.0, sum(values.values())))
    forecasts_df = shocks.shock_adjusted_forecast(make_df(spark, rows))
    assert_same_rows(
        forecasts_df.select(
            "ticker", "passing_shock_weeks", "level_shift", "adjusted_forecast"
        ),
        expected,
    )


def test_one_and_two_week_spikes_are_discounted_at_any_offset(spark):
    rows, expected = [], []
    for spike_weeks in [
        range(start, start + length) for length in (1, 2) for start in range(9 - length)
    ]:
        values = {
            day: 30.0 if week in spike_weeks else 10.0
            for day, week in WEEKS_BEFORE_MARCH.items()
        }
        rows += [
            make_period_row("Day", day, value, ticker=str(spike_weeks))
            for day, value in values.items()
        ]
        expected.append(
            (str(spike_weeks), len(spike_weeks), None, sum(values.values()))
        )
    forecasts_df = shocks.shock_adjusted_forecast(make_df(spark, rows))
    assert_same_rows(
        forecasts_df.select(
            "ticker", "passing_shock_weeks", "level_shift", "adjusted_forecast"
        ),
        expected,
    )


def test_training_handles_small_and_empty_training_sets(spark, tiny_tables):
    features_df = materialize(
        build_snapshot_features(read_table(spark, tiny_tables, "day_feed"))
    )
    model = quarter_model.train(features_df, HOLDOUT_FROM)
    shifted_model = quarter_model.train(
        features_df.withColumn("outcome", F.col("outcome") + 0.3), HOLDOUT_FROM
    )
    assert (
        0
        < model.training_rows
        == features_df.where("is_scored and year(quarter_start) < 2024").count()
        < 50
    )
    assert shifted_model.centre["1"] - model.centre["1"] == pytest.approx(0.3, abs=0.03)

    untrained = quarter_model.train(features_df, date(2000, 1, 1))
    scores_df = (
        untrained.score(features_df)
        .where("is_scored")
        .select("lower_bound", "upper_bound", "miss_probability")
    )
    assert untrained.training_rows == 0 and np.isfinite(scores_df.collect()).all()


def test_variation_within_historical_volatility_is_not_flagged_as_shock(spark):
    def noisy_value(day: date) -> float:
        return 100 * random.Random(day.toordinal() // 7).uniform(0.7, 1.3)

    stable_then_noisy_rows = days("2022-01-01", "2023-12-31", 100.0) + days(
        "2024-01-01", "2024-03-31", noisy_value
    )
    rows = stable_then_noisy_rows + days(
        "2022-01-01", "2024-03-31", noisy_value, ticker="Erratic"
    )
    latest = shocks.shock_adjusted_forecast(make_df(spark, rows), shock_size=0.1).where(
        "quarter_start = '2024-01-01'"
    )
    has_shock = F.expr("passing_shock_weeks > 0 or level_shift is not null")
    assert_same_rows(
        latest.select("ticker", has_shock), [("A", True), ("Erratic", False)]
    )


def test_shock_adjusted_forecasts_outperform_run_rate(spark, large_tables, outcomes):
    forecasts = learned.shock_adjusted_forecast(spark, large_tables).toPandas()
    scored = forecasts.merge(outcomes, on=["ticker", "indexname", "quarter_start"])
    assert len(scored) == len(outcomes)
    assert (
        scored.adjusted_forecast / scored.total - 1
    ).abs().median() <= 0.8 * scored.run_rate_error.median()


def test_stored_weights_are_used_by_later_forecasts(spark, tmp_path):
    rows = days(
        "2022-01-01", "2024-03-31", lambda day: 30.0 if day.month % 3 == 0 else 10.0
    )
    weights_df = learning.learn_series_weights(make_df(spark, rows), str(tmp_path))
    assert weights_df.first().weight < 0.05
    feed_df = make_df(spark, rows + days("2024-01-01", "2024-03-31", ticker="New"))
    latest = (
        blend_weights.forecast_with_weights(feed_df, weights_df)
        .where("quarter_start = '2024-01-01'")
        .collect()
    )
    assert {row.ticker: row.hybrid_forecast for row in latest} == pytest.approx(
        {"A": 1530, "New": 91}, rel=0.02
    )
