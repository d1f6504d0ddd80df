"""DuckDB SQL equivalents of the queries in ``plans.official``."""

from quartercast.plans.shared_sql import (
    EARLIER_QUARTERS,
    HAS_SERIES_KEYS,
    build_forecasts_sql,
    qualify_latest_version,
    kept_days,
)

_FEED_AND_OFFICIAL_CTES = f"""
days AS {kept_days()}, summed AS (
    SELECT ticker, indexname, quarter_end, count(*) AS days_kept, sum(value) AS feed_total,
           bool_or(periodend = quarter_start) AND bool_or(periodend = quarter_end) AS has_both_ends
    FROM days GROUP BY ticker, indexname, quarter_end
), official AS (
    FROM official_totals WHERE {HAS_SERIES_KEYS} AND quarter_end IS NOT NULL AND official_value IS NOT NULL
    {qualify_latest_version("ticker, indexname, quarter_end", "published_at", "official_value")}
)"""

OFFICIAL_RECONCILIATION = f"""
WITH {_FEED_AND_OFFICIAL_CTES}
SELECT ticker, indexname, quarter_end, coalesce(days_kept, 0) AS feed_days, feed_total, official_value,
       CASE WHEN official_value IS NULL THEN 'no_official' WHEN feed_days = 0 THEN 'no_feed'
            WHEN abs(feed_total - official_value) <= 0.01 * abs(official_value) THEN 'match'
            ELSE 'mismatch' END AS status
FROM summed FULL JOIN official USING (ticker, indexname, quarter_end)
"""

BENCHMARKED_DAYS = f"""
WITH {_FEED_AND_OFFICIAL_CTES}, factors AS (
    SELECT *, if(days_kept = days_in_quarter AND feed_total > 0 AND official_value > 0,
                 official_value / feed_total, 1) AS factor, value * factor AS scaled
    FROM days JOIN summed USING (ticker, indexname, quarter_end)
    LEFT JOIN official USING (ticker, indexname, quarter_end)
)
SELECT ticker, indexname, periodend, factor, scaled AS value,
       sum(scaled) OVER (PARTITION BY ticker, indexname ORDER BY periodend) AS cumulativevalue
FROM factors
"""

OFFICIAL_CALIBRATION = f"""
WITH {_FEED_AND_OFFICIAL_CTES}, labelled AS (
    FROM summed JOIN official USING (ticker, indexname, quarter_end) WHERE has_both_ends
)
SELECT own.ticker, own.indexname, own.quarter_end, own.feed_total, count(past.feed_total) AS examples,
       coalesce(sum(past.feed_total * official_value) / nullif(sum(pow(past.feed_total, 2)), 0), 1) AS factor,
       factor * own.feed_total AS predicted_official
FROM summed AS own LEFT JOIN labelled AS past
  ON past.ticker = own.ticker AND past.indexname = own.indexname AND past.quarter_end < own.quarter_end
WHERE own.has_both_ends GROUP BY own.ticker, own.indexname, own.quarter_end, own.feed_total
"""

FORECAST_VS_OFFICIAL = f"""
WITH first_reported AS (
    FROM official_totals WHERE published_at IS NOT NULL AND official_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, indexname, quarter_end ORDER BY published_at, official_value) = 1
)
SELECT ticker, indexname, quarter_end, hybrid AS hybrid_forecast, official_value, published_at,
       if(hybrid > 0, official_value / hybrid, NULL) AS surprise_ratio
FROM {build_forecasts_sql(peers=EARLIER_QUARTERS)} LEFT JOIN first_reported USING (ticker, indexname, quarter_end)
WHERE is_snapshot
"""
