"""DuckDB reference queries for ``plans.day_series``."""

from quartercast.plans.shared_sql import (
    VALID_DAY_FILTER,
    qualify_latest_version,
    kept_days,
)

GAP_FREE_DAYS = f"""
WITH kept AS (
    SELECT ticker, indexname, periodend, value, cumulativevalue FROM day_feed
    WHERE {VALID_DAY_FILTER} AND value IS NOT NULL AND cumulativevalue IS NOT NULL
    {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value", "cumulativevalue")}
), gaps AS (
    SELECT *, lead(periodend) OVER series - periodend - 1 AS missing,
           round(lead(cumulativevalue - value) OVER series - cumulativevalue, 4) / missing AS share
    FROM kept WINDOW series AS (PARTITION BY ticker, indexname ORDER BY periodend)
)
SELECT *, false AS is_filled FROM kept
UNION ALL
SELECT ticker, indexname, periodend + k::INT, share, cumulativevalue + k * share, true
FROM (SELECT *, unnest(generate_series(1, missing)) AS k FROM gaps)
"""

PERIOD_ROLLUP = f"""
WITH periods AS (
    SELECT ticker, indexname, grain, (date_trunc(grain, periodend) + ('1 ' || grain)::INTERVAL)::DATE AS ends,
           sum(value) AS amount
    FROM (SELECT *, unnest(['Week', 'Month', 'Quarter', 'Year']) AS grain FROM {kept_days()}) GROUP BY ALL
)
SELECT ticker, indexname, grain AS duration, ends AS periodend, amount AS value,
       sum(amount) OVER (PARTITION BY ticker, indexname, grain ORDER BY ends) AS cumulativevalue
FROM periods
"""

YEAR_OVER_YEAR = f"""
WITH summed AS (
    SELECT *, sum(value) OVER (PARTITION BY ticker, indexname, quarter_start ORDER BY periodend) AS qtd
    FROM {kept_days()}
)
SELECT own.ticker, own.indexname, own.periodend, own.qtd AS quarter_to_date_value, past.qtd AS prior_year_value,
       if(past.qtd > 0, own.qtd / past.qtd, NULL) AS ratio
FROM summed AS own ASOF LEFT JOIN summed AS past
  ON past.ticker = own.ticker AND past.indexname = own.indexname
 AND past.quarter_start = (own.quarter_start - INTERVAL 1 YEAR)::DATE
 AND past.periodend <= (own.periodend - INTERVAL 1 YEAR)::DATE
"""

SHOCK_DAYS = f"""
WITH days AS {kept_days()}
SELECT own.ticker, own.indexname, own.periodend, own.value,
       list(past.value ORDER BY past.value)[(count(*) + 1) // 2] AS baseline,
       CASE WHEN own.value > 2 * baseline THEN 'up' WHEN own.value < baseline / 2 THEN 'down' END AS direction
FROM (SELECT *, periodend - unnest(generate_series(7, 56, 7))::INT AS compared FROM days) AS own
JOIN days AS past ON past.ticker = own.ticker AND past.indexname = own.indexname AND past.periodend = compared
GROUP BY own.ticker, own.indexname, own.periodend, own.value
HAVING count(*) >= 4 AND baseline > 0 AND direction IS NOT NULL
"""
