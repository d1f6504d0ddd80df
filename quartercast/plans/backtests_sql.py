"""DuckDB reference queries for ``plans.backtests``."""

from quartercast.plans.shared_sql import (
    EARLIER_QUARTERS,
    IS_SCORABLE,
    build_forecasts_sql,
    kept_days,
)

BLENDABLE_SNAPSHOTS = f"""(
FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} WHERE is_snapshot AND {IS_SCORABLE} AND qtd IS NOT NULL AND curve > 0)"""

ACCURACY_BY_SERIES = f"""
SELECT ticker, indexname, count(*) AS quarters, avg(abs(hybrid / total - 1)) AS mape,
       avg(hybrid / total - 1) AS bias, sqrt(avg(pow(hybrid - total, 2))) AS rmse
FROM {build_forecasts_sql()} WHERE is_snapshot AND {IS_SCORABLE} GROUP BY ALL
"""

ACCURACY_BY_DAY_OF_QUARTER = f"""
SELECT n::INT AS day_of_quarter, count(*) AS forecasts, avg(abs(simple / total - 1)) AS simple_mape,
       avg(abs(seasonal / total - 1)) AS seasonal_mape, avg(abs(hybrid / total - 1)) AS hybrid_mape
FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} WHERE {IS_SCORABLE} AND qtd IS NOT NULL AND curve > 0 GROUP BY ALL
"""

CONVERGENCE_DAYS = f"""
WITH quarters AS (
    SELECT ticker, indexname, quarter_start, quarter_end,
           max(periodend) FILTER (coalesce(abs((hybrid - total) / total) > 0.05, true)) AS last_miss
    FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} WHERE {IS_SCORABLE} GROUP BY ALL
)
SELECT ticker, indexname, quarter_start,
       nullif(coalesce(last_miss + 1, quarter_start), quarter_end + 1) AS settled_from,
       coalesce(quarter_end - settled_from + 1, 0)::INT AS settled_days
FROM quarters
"""

BLEND_WEIGHT_SWEEP = f"""
SELECT indexname, weight_pct, count(*) AS forecasts,
       avg(abs((weight_pct / 100 * simple + (1 - weight_pct / 100) * seasonal) / total - 1)) AS mape
FROM (SELECT *, unnest(generate_series(0, 100, 10))::INT AS weight_pct FROM {BLENDABLE_SNAPSHOTS}) GROUP BY ALL
"""

LARGEST_FORECAST_ERRORS = f"""
WITH errors AS (
    SELECT *, round((hybrid - total) / total, 4) AS forecast_error FROM {build_forecasts_sql()}
    WHERE is_snapshot AND {IS_SCORABLE} AND hybrid IS NOT NULL
)
SELECT quarter_start, (row_number() OVER worst_first)::INT AS miss_rank, ticker, indexname,
       hybrid AS hybrid_forecast, total AS quarter_total, forecast_error
FROM errors
WINDOW worst_first AS (PARTITION BY quarter_start ORDER BY abs(forecast_error) DESC, ticker, indexname)
QUALIFY miss_rank <= 20
"""

INDEX_ROLLUP = f"""
SELECT indexname, quarter_start, count(*) AS tickers, sum(hybrid) AS forecast_sum, sum(total) AS actual_sum,
       sum(hybrid) / nullif(sum(total), 0) AS forecast_ratio
FROM {build_forecasts_sql()} WHERE is_snapshot AND hybrid IS NOT NULL GROUP BY ALL
"""

SEASONAL_STABILITY = f"""
WITH shares AS (
    SELECT ticker, indexname, quarter_start, sum(if(month(periodend) % 3 = 0, 0, value)) / sum(value) AS share
    FROM {kept_days()} GROUP BY ticker, indexname, quarter_start
    HAVING bool_or(periodend = quarter_start) AND bool_or(periodend = quarter_end) AND sum(value) > 0
)
SELECT ticker, indexname, quarter(quarter_start)::INT AS quarter_of_year, count(*) AS years,
       avg(share) AS mean_share, min(share) AS min_share, max(share) AS max_share,
       stddev_samp(share) AS stddev_share
FROM shares GROUP BY ALL HAVING count(*) >= 2
"""

EVEN_SPREAD_ERROR = f"""
WITH placed AS (
    SELECT *, date_trunc(grain, periodend)::DATE AS period_start,
           CASE grain WHEN 'Week' THEN 7 WHEN 'Month' THEN day(last_day(periodend))
                ELSE days_in_quarter END AS period_days
    FROM (SELECT *, unnest(['Week', 'Month', 'Quarter']) AS grain FROM {kept_days()})
), misses AS (
    SELECT *, abs(value - avg(value) OVER period) AS miss FROM placed
    WINDOW period AS (PARTITION BY ticker, indexname, grain, period_start)
    QUALIFY count(*) OVER period = period_days
)
SELECT indexname, grain AS duration, count(DISTINCT (ticker, period_start)) AS periods,
       sum(miss) / nullif(sum(abs(value)), 0) AS relative_error
FROM misses GROUP BY indexname, grain
"""
