"""DuckDB SQL equivalents of the queries in ``plans.learned`` that have a closed-form solution."""

from quartercast.plans.shared_sql import (
    VALID_DAYS,
    EARLIER_QUARTERS,
    VALID_DAY_FILTER,
    build_forecasts_sql,
    spans,
)


def _series_weights_sql(history: str) -> str:
    return f"""
    WITH days AS MATERIALIZED {build_forecasts_sql(history, EARLIER_QUARTERS)}, fits AS (
        SELECT ticker, indexname, count(*) AS seen, max(abs(simple - seasonal)) AS disagreement,
               sum((simple - seasonal) * (total - seasonal)) / sum(pow(simple - seasonal, 2)) AS unbounded
        FROM days WHERE is_snapshot AND has_first_day AND has_last_day AND qtd IS NOT NULL AND curve > 0
        GROUP BY ALL
    )
    SELECT ticker, indexname, coalesce(seen, 0) AS examples,
           if(seen >= 4 AND disagreement > 0.001, least(greatest(unbounded, 0), 1), 0.7) AS weight
    FROM (SELECT DISTINCT ticker, indexname FROM days) LEFT JOIN fits USING (ticker, indexname)"""


SERIES_BLEND_WEIGHTS = _series_weights_sql(VALID_DAYS)

_WEIGHTS_BEFORE_2024 = _series_weights_sql(
    f"(FROM {VALID_DAYS} WHERE year(periodend) < 2024)"
)

SERIES_WEIGHT_FORECASTS = f"""
SELECT ticker, indexname, quarter_start, periodend AS as_of_date, own AS weight,
       coalesce(own * simple + (1 - own) * seasonal, simple) AS hybrid_forecast, total AS quarter_total
FROM (SELECT *, coalesce(weight, 0.7) AS own
      FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} LEFT JOIN ({_WEIGHTS_BEFORE_2024}) USING (ticker, indexname))
WHERE is_snapshot AND year(quarter_start) >= 2024
"""

WEEKDAY_WEIGHTED_DAYS = f"""
WITH quotients AS (
    SELECT indexname, isodow(periodend) AS weekday,
           value / avg(value) OVER (PARTITION BY ticker, indexname) AS quotient
    FROM day_feed WHERE {VALID_DAY_FILTER} AND value > 0
), weights AS (
    SELECT indexname, weekday, avg(quotient) AS learned FROM quotients GROUP BY ALL
), days AS (
    SELECT *, span_start + unnest(range(days))::INT AS periodend FROM {spans()}
)
SELECT ticker, indexname, periodend, coalesce(learned, 1) AS weight,
       period_value * weight / sum(weight) OVER (PARTITION BY ticker, indexname, period_end) AS value
FROM (SELECT *, isodow(periodend) AS weekday FROM days) LEFT JOIN weights USING (indexname, weekday)
"""
