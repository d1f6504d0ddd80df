"""Test queries that cannot be expressed in SQL against brute-force NumPy reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, islice, pairwise

import numpy as np
import pytest

from quartercast.operators.expansion import expand_to_days
from quartercast.operators.forecast_variants import current_quarter_nowcast
from quartercast.operators.progress import compute_quarter_totals
from quartercast.operators.skew import HOT_GROUP_SETTING
from quartercast.plans import (
    backtests,
    conversion,
    day_series,
    learned,
    quality,
    shared_sql,
)
from quartercast.plans.shared_sql import (
    EARLIER_QUARTERS,
    HAS_SERIES_KEYS,
    VALID_DAY_FILTER,
    IS_SCORABLE,
    qualify_latest_version,
)
from quartercast.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, settings


@pytest.fixture(params=["messy_tables", "sample_tables"])
def tables(request, spark):
    skew_conf = {HOT_GROUP_SETTING: "5"} if request.param == "messy_tables" else {}
    with settings(spark, skew_conf):
        yield request.getfixturevalue(request.param)


def query_grouped_rows(
    tables_dir: str, sql: str, key_columns: int = 2
) -> dict[tuple, list[tuple]]:
    """Run ``sql`` in DuckDB and return its rows in ascending order, grouped by the first ``key_columns`` columns."""
    with connect_duckdb(tables_dir) as connection:
        rows = connection.sql(f"FROM ({sql}) ORDER BY ALL").fetchall()
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_columns]].append(row[key_columns:])
    return groups


def solve_smoothest_daily_values(lengths: list[int], totals: list[float]) -> np.ndarray:
    """Minimise squared day-to-day differences subject to the period totals by solving the full KKT system."""
    n_days = sum(lengths)
    diff_matrix = np.diff(np.eye(n_days), axis=0)
    sum_matrix = np.repeat(np.eye(len(lengths)), lengths, axis=1)
    kkt_matrix = np.block(
        [
            [diff_matrix.T @ diff_matrix, sum_matrix.T],
            [sum_matrix, np.zeros((len(lengths),) * 2)],
        ]
    )
    return np.linalg.solve(kkt_matrix, np.concatenate([np.zeros(n_days), totals]))[
        :n_days
    ]


def test_smooth_daily_expansion_matches_constrained_optimum(spark, messy_tables):
    result = conversion.smooth_daily_expansion(spark, messy_tables).collect()
    actual = {
        (row.ticker, row.indexname, row.periodend, row.source_periodend): row.value
        for row in result
    }
    expected = {}
    sql = f"SELECT ticker, indexname, span_start, days, period_value FROM {shared_sql.spans()}"
    for series, spans in query_grouped_rows(messy_tables, sql).items():
        for is_null, run in groupby(spans, key=lambda span: span[2] is None):
            starts, lengths, totals = zip(*run)
            values = iter(
                [None] * sum(lengths)
                if is_null
                else solve_smoothest_daily_values(lengths, totals)
            )
            for start, length in zip(starts, lengths):
                for offset in range(length):
                    expected[
                        *series, start + timedelta(offset), start + timedelta(length)
                    ] = next(values)
    assert len(result) == len(expected) > 0
    assert actual == pytest.approx(expected, abs=1e-5)


def test_raking_matches_iterative_scaling_of_daily_values(spark, tables):
    sql = f"""
    SELECT ticker, indexname, duration, periodend, value FROM period_feed
    WHERE {HAS_SERIES_KEYS} AND periodend IS NOT NULL AND duration IN ('Week', 'Month')
    {qualify_latest_version("ticker, indexname, duration, periodend", "releaseddate", "value")}"""
    spans = defaultdict(lambda: {"Week": [], "Month": []})
    for (*series, duration), periods in query_grouped_rows(
        tables, sql, key_columns=3
    ).items():
        for (start, _), (end, value) in pairwise(periods):
            if value is not None and value > 0:
                span_dates = [
                    start + timedelta(offset) for offset in range((end - start).days)
                ]
                spans[tuple(series)][duration].append((span_dates, value))

    expected = []
    for series, spans_by_duration in spans.items():
        daily_values = {
            day: total / len(days)
            for days, total in spans_by_duration["Week"]
            for day in days
        }
        covered_months = [
            (days, total)
            for days, total in spans_by_duration["Month"]
            if all(day in daily_values for day in days)
        ]
        for days, total in (covered_months + spans_by_duration["Week"]) * 20:
            factor = total / sum(daily_values[day] for day in days)
            daily_values.update({day: daily_values[day] * factor for day in days})
        expected += [(*series, day, value) for day, value in daily_values.items()]
    assert expected
    assert_same_rows(conversion.multi_cadence_raking(spark, tables), expected)


def test_downsampled_series_stay_within_error_tolerance(spark, tables):
    sql = f"""
    SELECT ticker, indexname, periodend, cumulativevalue FROM day_feed WHERE {VALID_DAY_FILTER} AND cumulativevalue NOTNULL
    {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "cumulativevalue")}"""
    points_by_series = query_grouped_rows(tables, sql)
    downsampled = day_series.approx_chart_series(spark, tables).collect()
    assert len(downsampled) == len(points_by_series)
    for row in downsampled:
        points = points_by_series[row.ticker, row.indexname]
        retained_points = list(zip(row.kept_days, row.kept_values))
        assert row.points == len(points) and retained_points == sorted(
            set(retained_points) & set(points)
        )
        assert (retained_points[0], retained_points[-1]) == (points[0], points[-1])
        x, y = np.array([(day.toordinal(), value) for day, value in points]).T
        interpolated = np.interp(
            x, [day.toordinal() for day in row.kept_days], row.kept_values
        )
        assert np.abs(interpolated - y).max() <= 0.005 * np.ptp(y) * (1 + 1e-9)


def test_downsampling_retains_under_ten_percent_of_cumulative_points(
    spark, sample_tables
):
    downsampled = day_series.approx_chart_series(spark, sample_tables).collect()
    assert (
        sum(len(row.kept_days) for row in downsampled)
        < sum(row.points for row in downsampled) / 10
    )


def douglas_peucker_inner_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> int:
    errors = np.abs(y - np.interp(x, x[[0, -1]], y[[0, -1]]))
    split_index = errors.argmax()
    if errors[split_index] <= tolerance:
        return 0
    return 1 + sum(
        douglas_peucker_inner_points(x[segment], y[segment], tolerance)
        for segment in np.s_[: split_index + 1, split_index:]
    )


def test_downsampling_retains_at_most_twice_the_points_of_douglas_peucker(
    spark, tables
):
    qualify_clause = qualify_latest_version(
        "ticker, indexname, periodend", "releaseddate", "cumulativevalue"
    )
    points_sql = f"FROM day_feed WHERE {VALID_DAY_FILTER} AND cumulativevalue NOTNULL {qualify_clause}"
    reference_count = 0
    for points in query_grouped_rows(
        tables, f"SELECT ticker, indexname, periodend, cumulativevalue {points_sql}"
    ).values():
        x, y = np.array([(day.toordinal(), value) for day, value in points]).T
        reference_count += min(len(points), 2) + douglas_peucker_inner_points(
            x, y, 0.005 * np.ptp(y)
        )
    assert (
        sum(
            len(row.kept_days)
            for row in day_series.approx_chart_series(spark, tables).collect()
        )
        <= 2 * reference_count
    )


def test_episodes_are_minimum_cost_segmentation_of_weeks(spark, tables):
    weekly_sql = f"""SELECT ticker, indexname, date_trunc('week', periodend)::DATE, avg(value)
        FROM {shared_sql.kept_days()} GROUP BY ALL HAVING count(*) >= 5 AND avg(value) > 0.001"""
    expected = query_grouped_rows(tables, weekly_sql)
    actual = sorted(day_series.level_episode_history(spark, tables).collect())
    assert_same_rows(
        [row[:4] for row in actual],
        [key + week for key, weeks in expected.items() for week in weeks],
    )
    for series, rows in islice(groupby(actual, lambda row: row[:2]), 12):
        log_means, min_costs = np.log([mean for _, mean in expected[series]]), [0.0]
        for end in range(1, len(log_means) + 1):
            min_costs.append(
                min(
                    min_costs[start] + 0.25 + log_means[start:end].var() * (end - start)
                    for start in range(end)
                )
            )
        episodes = [
            list(weeks) for _, weeks in groupby(rows, lambda row: row.episode_start)
        ]
        log_segments = [
            np.log([row.weekly_mean for row in weeks]) for weeks in episodes
        ]
        assert sum(
            0.25 + segment.var() * len(segment) for segment in log_segments
        ) == pytest.approx(min_costs[-1], abs=1e-6)
        levels = [np.nan, *(np.exp(segment.mean()) for segment in log_segments), np.nan]
        for weeks, prev_level, level, next_level in zip(
            episodes, levels, levels[1:], levels[2:]
        ):
            is_transient = (
                len(weeks) <= 5 and (level - prev_level) * (level - next_level) > 0
            )
            assert [row[4:] for row in weeks] == [
                (weeks[0].week_start, pytest.approx(level), is_transient)
            ] * len(weeks)


def assert_percentiles(estimates: tuple, values: list[tuple]) -> None:
    """Assert that the p50, p90 and p99 estimates each occur in the sorted ``values``, within the rank tolerance."""
    sorted_values = np.array(values).ravel()
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        ranks = (
            np.flatnonzero(np.isclose(sorted_values, estimate, rtol=1e-9, atol=1e-9))
            + 1
        )
        assert (
            np.abs(ranks - quantile * len(sorted_values)).min()
            <= 0.005 * len(sorted_values) + 1
        )


def test_error_quantiles(spark, tables):
    sql = f"SELECT n, abs(hybrid / total - 1) FROM {shared_sql.build_forecasts_sql()} WHERE total <> 0 AND qtd NOTNULL"
    errors = query_grouped_rows(tables, sql, key_columns=1)
    result = backtests.approx_error_quantiles(spark, tables).collect()
    assert len(result) == len(errors)
    for day, forecast_count, *estimates in result:
        assert forecast_count == len(errors[day,])
        assert_percentiles(estimates, errors[day,])


def test_release_lag(spark, tables):
    sql = """
    SELECT ticker, duration, (epoch_us(releaseddate) - epoch_us(periodend::TIMESTAMP)) / 3.6e9 AS hours
    FROM (FROM day_feed UNION ALL FROM period_feed) WHERE ticker NOTNULL AND duration NOTNULL AND hours NOTNULL"""
    lags = query_grouped_rows(tables, sql)
    result = quality.approx_release_lag(spark, tables).collect()
    assert len(result) == len(lags)
    for ticker, duration, release_count, max_lag, *estimates in result:
        assert (release_count, max_lag) == pytest.approx(
            (len(lags[ticker, duration]), lags[ticker, duration][-1][0])
        )
        assert_percentiles(estimates, lags[ticker, duration])


def test_active_series(spark, tables):
    sql = f"""
    SELECT grain, date_trunc(grain, periodend)::DATE, count(*),
           count(DISTINCT (ticker, indexname)), count(DISTINCT ticker)
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM (FROM day_feed UNION ALL FROM period_feed))
    WHERE {HAS_SERIES_KEYS} AND periodend NOTNULL AND value NOTNULL GROUP BY ALL"""
    counts = query_grouped_rows(tables, sql)
    result = quality.approx_active_series(spark, tables).collect()
    assert len(result) == len(counts)
    for grain, start, feed_rows, *estimates in result:
        ((row_count, *distinct_counts),) = counts[grain, start]
        assert feed_rows == row_count and estimates == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_blend_weight_minimises_mape_per_ticker(spark, tables):
    sql = f"""
    SELECT ticker, simple / total - 1, seasonal / total - 1 FROM {shared_sql.build_forecasts_sql(peers=EARLIER_QUARTERS)}
    WHERE is_snapshot AND {IS_SCORABLE} AND seasonal NOTNULL QUALIFY count(*) OVER (PARTITION BY ticker) >= 4"""
    errors = query_grouped_rows(tables, sql, key_columns=1)
    result = learned.robust_blend_weight(spark, tables).collect()
    assert len(result) == len(errors) > 0
    for ticker, forecast_count, weight, mape in result:
        simple_errors, seasonal_errors = np.array(errors[ticker,]).T
        weights = np.append(np.linspace(0, 1, 2001), weight)[:, None]
        mapes = np.abs(weights * simple_errors + (1 - weights) * seasonal_errors).mean(
            axis=1
        )
        assert forecast_count == len(simple_errors) and 0 <= weight <= 1
        assert mape == pytest.approx(mapes[-1], abs=1e-9) and mape <= mapes.min() + 1e-9


def k_means_cost(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> float:
    def compute_sq_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while (
        len(centroids) < n_clusters
        and (sampling_weights := compute_sq_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
    for _ in range(100):
        assignments = compute_sq_distances(centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    return compute_sq_distances(centroids).min(axis=1).sum()


def test_shape_cluster_cost_is_comparable_to_k_means_with_restarts(spark, tables):
    shares_sql = ", ".join(
        f"sum(value) FILTER (periodend - quarter_start < {day}) / sum(value)"
        for day in range(10, 90, 10)
    )
    sql = f"""
    SELECT ticker, indexname, {shares_sql} FROM {shared_sql.kept_days()} GROUP BY ticker, indexname, quarter_start
    HAVING min(value) > 0 AND min(periodend) = quarter_start AND max(periodend) = max(quarter_end)"""
    quarters = query_grouped_rows(tables, sql)
    result = learned.seasonal_shape_clusters(spark, tables).toPandas()
    series_keys = list(zip(result.ticker, result.indexname))
    assert sorted(series_keys) == sorted(quarters) and list(result.quarters) == [
        len(quarters[key]) for key in series_keys
    ]

    shapes = np.array([np.median(quarters[key], axis=0) for key in series_keys])
    centroids = np.array(
        [
            shapes[result.cluster_id == cluster].mean(axis=0)
            for cluster in result.cluster_id
        ]
    )
    assert set(result.cluster_id) == set(range(min(5, len(series_keys))))
    assert list(result.distance) == pytest.approx(
        list(np.linalg.norm(shapes - centroids, axis=1)), abs=1e-9
    )
    best_cost = min(
        k_means_cost(shapes, 5, np.random.default_rng(seed)) for seed in range(10)
    )
    assert (result.distance**2).sum() <= 1.1 * best_cost + 1e-9
