"""DuckDB SQL equivalents of the queries in ``plans.forecasts``."""

from quartercast.plans.shared_sql import (
    VALID_DAYS,
    EARLIER_QUARTERS,
    VALID_DAY_FILTER,
    QUARTER_COLUMNS,
    all_row_forecasts_sql,
    derived_days_sql,
    build_forecasts_sql,
    qualify_latest_version,
    kept_days,
    report,
)

DAY_FEED_REPORT = report("day_feed")

PERIOD_FEED_REPORT = report(derived_days_sql())

FORECAST_TIMELINE = f"""
SELECT ticker, indexname, n::INT AS day_of_quarter, quarter_start, quarter_end, days_in_quarter, duration,
       periodend, value, cumulativevalue, releaseddate, yoychange, indexhealth, remark, periodend AS day_date,
       qtd AS quarter_to_date_value, total AS quarter_total, qtd / nullif(total, 0) AS quarter_proportion,
       curve AS avg_cum_prop, peer_quarters AS num_quarters, simple AS simple_forecast,
       seasonal AS seasonal_forecast, hybrid AS hybrid_forecast,
       cumulativevalue - qtd + hybrid AS forecast_cumulativevalue, periodend AS as_of_date,
       month(periodend) % 3 = 0 AS is_mid_quarter,
       CASE WHEN abs(hybrid / nullif(total, 0) - 1) < 1e-9 THEN 0
            ELSE hybrid / nullif(total, 0) - 1 END AS forecast_error_pct
FROM {all_row_forecasts_sql("day_feed")}
"""

QUARTER_TOTALS = f"""
SELECT ticker, indexname, {QUARTER_COLUMNS}, count(*) AS day_rows, count(DISTINCT periodend) AS days_present,
       sum(value) AS quarter_total
FROM day_feed WHERE duration = 'Day' AND periodend IS NOT NULL GROUP BY ALL
"""

QUARTER_TO_DATE = f"""
SELECT ticker, indexname, periodend, quarter_start, quarter_end, days_in_quarter, n::INT AS day_of_quarter,
       qtd AS quarter_to_date_value, total AS quarter_total, qtd / nullif(total, 0) AS quarter_proportion,
       coalesce(is_snapshot, false) AS is_snapshot
FROM {build_forecasts_sql()}
"""

SEASONAL_CURVE = f"""
SELECT ticker, indexname, n::INT AS day_of_quarter, avg(qtd / nullif(total, 0)) AS avg_cum_prop,
       count(DISTINCT quarter_start) AS num_quarters
FROM {build_forecasts_sql()} GROUP BY ALL
"""

SAME_QUARTER_FORECAST = f"""
SELECT ticker, indexname, quarter_start, periodend AS as_of_date, coalesce(ratios, 0) AS history_quarters,
       simple AS simple_forecast, hybrid AS hybrid_forecast, total AS quarter_total
FROM {build_forecasts_sql(peers=f"{EARLIER_QUARTERS} AND month(peer.quarter_start) = month(own.quarter_start)")}
WHERE is_snapshot
"""

CALENDAR_DAY_FORECAST = f"""
WITH summed AS (
    SELECT *, (periodend - quarter_start + 1)::INT AS n, sum(value) OVER (quarter ORDER BY periodend) AS qtd,
           sum(value) OVER quarter AS total
    FROM {kept_days()} WINDOW quarter AS (PARTITION BY ticker, indexname, quarter_start)
), curves AS (
    SELECT ticker, indexname, n, avg(qtd / nullif(total, 0)) AS curve FROM summed GROUP BY ALL
)
SELECT ticker, indexname, periodend, n AS day_of_quarter, qtd AS quarter_to_date_value, curve AS avg_cum_prop,
       qtd / n * days_in_quarter AS simple_forecast,
       if(curve > 0, 0.7 * simple_forecast + 0.3 * qtd / curve, simple_forecast) AS hybrid_forecast
FROM summed JOIN curves USING (ticker, indexname, n)
"""

AS_RELEASED_FORECAST = f"""
WITH known AS (
    SELECT ticker, indexname, periodend, value AS known_value FROM {VALID_DAYS}
    WHERE value IS NOT NULL AND month(periodend) % 3 <> 0
      AND epoch_us(releaseddate) < epoch_us(quarter_start + INTERVAL 2 MONTH)
    {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value")}
)
SELECT ticker, indexname, quarter_start, count(known_value) AS known_days,
       avg(known_value) * max(days_in_quarter) AS known_forecast,
       avg(value) FILTER (month(periodend) % 3 <> 0) * max(days_in_quarter) AS hindsight_forecast,
       sum(value) AS quarter_total
FROM {kept_days()} LEFT JOIN known USING (ticker, indexname, periodend)
GROUP BY ticker, indexname, quarter_start HAVING bool_or(month(periodend) % 3 <> 0)
"""

CURRENT_QUARTER_NOWCAST = f"""
SELECT ticker, indexname, quarter_start, periodend AS as_of_date, qtd AS quarter_to_date_value,
       simple AS simple_forecast, seasonal AS seasonal_forecast, hybrid AS hybrid_forecast
FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} {qualify_latest_version("ticker, indexname", "quarter_start", "n")}
"""

_DAYS_IN_FISCAL_QUARTERS = f"""(
WITH quarters AS (
    SELECT ticker, periodend AS quarter_start,
           lead(periodend) OVER (PARTITION BY ticker ORDER BY periodend) - 1 AS quarter_end
    FROM (SELECT DISTINCT ticker, periodend FROM period_feed
          WHERE duration = 'Custom Quarter' AND periodend IS NOT NULL)
)
SELECT *, quarter_end - quarter_start + 1 AS days_in_quarter FROM day_feed JOIN quarters USING (ticker)
WHERE {VALID_DAY_FILTER} AND periodend BETWEEN quarter_start AND quarter_end)"""

FISCAL_QUARTER_FORECAST = f"""
SELECT ticker, indexname, quarter_start, quarter_end, periodend AS as_of_date, hybrid AS hybrid_forecast,
       total AS quarter_total
FROM {build_forecasts_sql(_DAYS_IN_FISCAL_QUARTERS)} WHERE is_snapshot
"""

POOLED_CURVE_FORECAST = f"""
WITH days AS MATERIALIZED {build_forecasts_sql(peers=EARLIER_QUARTERS)}, pooled AS (
    SELECT *, (SELECT avg(peer.qtd / nullif(peer.total, 0)) FROM days AS peer
               WHERE peer.indexname = own.indexname AND peer.n = own.n AND {EARLIER_QUARTERS}) AS pool
    FROM days AS own WHERE is_snapshot
)
SELECT ticker, indexname, quarter_start, periodend AS as_of_date,
       CASE WHEN ratios >= 4 THEN 'own' WHEN pool IS NOT NULL THEN 'pooled' ELSE 'none' END AS curve_source,
       if(ratios >= 4, curve, pool) AS avg_cum_prop,
       if(avg_cum_prop > 0, 0.7 * simple + 0.3 * qtd / avg_cum_prop, simple) AS hybrid_forecast
FROM pooled
"""

SMOOTHED_RUN_RATE_FORECAST = f"""
SELECT ticker, indexname, periodend,
       list_reduce(list(value) OVER (PARTITION BY ticker, indexname ORDER BY periodend),
                   lambda earlier, today: 0.1 * today + 0.9 * earlier) AS level,
       sum(value) OVER (PARTITION BY ticker, indexname, quarter_start ORDER BY periodend)
           + level * (quarter_end - periodend) AS smoothed_forecast
FROM {kept_days()}
"""

ERROR_BANDS = f"""
WITH positive AS MATERIALIZED (FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} WHERE is_snapshot AND hybrid > 0)
SELECT own.ticker, own.indexname, own.quarter_start, own.hybrid AS hybrid_forecast,
       count(peer.hybrid) AS past_forecasts,
       if(past_forecasts >= 5, own.hybrid * quantile_cont(peer.total / peer.hybrid, 0.1), NULL) AS lower_bound,
       if(past_forecasts >= 5, own.hybrid * quantile_cont(peer.total / peer.hybrid, 0.9), NULL) AS upper_bound
FROM positive AS own LEFT JOIN positive AS peer ON peer.indexname = own.indexname AND {EARLIER_QUARTERS}
GROUP BY own.ticker, own.indexname, own.quarter_start, own.hybrid
"""
