"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from quartercast.plans.conversion_sql import PERIOD_END_VOTES, DAILY_RATES_BY_CADENCE
from quartercast.plans.shared_sql import (
    DAYS_WITH_UPDATES,
    HAS_SERIES_KEYS,
    VALID_DAY_FILTER,
    VALID_PERIOD_FILTER,
    CADENCE_RANK,
    qualify_latest_version,
    kept_days,
)

_BOTH_FEEDS = f"""(
FROM (SELECT 'period_feed' AS feed, * FROM period_feed UNION ALL SELECT 'day_feed', * FROM day_feed)
WHERE {VALID_PERIOD_FILTER})"""

QUARANTINED_ROWS = f"""
SELECT *, concat_ws(',',
    if(coalesce(ticker, '') = '' OR coalesce(indexname, '') = '', 'missing_key', NULL),
    if({CADENCE_RANK} = 999 AND duration IS DISTINCT FROM 'Day', 'unknown_duration', NULL),
    if(periodend IS NULL, 'missing_date', NULL),
    if(value IS NULL, 'missing_value', NULL),
    if(cumulativevalue IS NULL, 'missing_cumulative', NULL),
    if({VALID_PERIOD_FILTER} AND count(*) OVER period > 1, 'repeated_period', NULL)) AS problems
FROM period_feed WINDOW period AS (PARTITION BY ticker, indexname, duration, periodend) QUALIFY problems <> ''
"""

DUPLICATE_PERIODS = f"""
SELECT feed, ticker, indexname, duration, periodend, count(*) AS copies,
       count(DISTINCT (value, cumulativevalue)) AS versions, min(value) AS min_value, max(value) AS max_value,
       max(releaseddate) AS last_released
FROM {_BOTH_FEEDS} GROUP BY ALL HAVING count(*) > 1
"""

CUMULATIVE_BREAKS = f"""
WITH kept AS (
    FROM {_BOTH_FEEDS}
    {qualify_latest_version("feed, ticker, indexname, duration, periodend", "releaseddate", "value", "cumulativevalue")}
)
SELECT feed, ticker, indexname, duration, periodend, value, cumulativevalue,
       lag(cumulativevalue) OVER series AS previous_cumulative,
       if(abs(cumulativevalue - value) <= 0.005, 'reset', 'mismatch') AS kind
FROM kept WINDOW series AS (PARTITION BY feed, ticker, indexname, duration ORDER BY periodend)
QUALIFY abs(cumulativevalue - (previous_cumulative + value)) > 0.005
"""

_ALL_VERSION_COLUMNS = (
    "releaseddate",
    "value",
    "cumulativevalue",
    "yoychange",
    "indexhealth",
    "remark",
)

TOTALS_WITHOUT_RESETS = f"""
WITH latest AS (
    FROM period_feed WHERE {VALID_PERIOD_FILTER} {qualify_latest_version("ticker, indexname, duration, periodend", *_ALL_VERSION_COLUMNS)}
), kept AS (
    SELECT *, lag(periodend, 1, periodend - 1) OVER series AS began,
           (bool_or(value > 0) OVER whole AND bool_or(value < 0) OVER whole) IS TRUE AS has_both_signs
    FROM latest
    WINDOW series AS (PARTITION BY ticker, indexname, duration ORDER BY periodend),
           whole AS (PARTITION BY ticker, indexname)
), suspects AS (
    SELECT ticker, indexname, duration, periodend AS restarted_on, lag(cumulativevalue) OVER totals AS dropped,
           (abs(cumulativevalue - value) <= 0.005) IS NOT TRUE AS is_hidden, has_both_signs
    FROM kept WHERE cumulativevalue IS NOT NULL
    WINDOW totals AS (PARTITION BY ticker, indexname, duration ORDER BY periodend)
    QUALIFY NOT is_hidden OR year(periodend) > year(lag(began) OVER totals)
        AND greatest(abs(cumulativevalue), abs(cumulativevalue - value)) < 0.9 * abs(dropped)
), restarts AS (
    SELECT *, count(*) FILTER (NOT is_hidden AND abs(dropped) > 0.005) OVER (PARTITION BY ticker, indexname) > 0
              OR NOT (is_hidden AND has_both_signs) AS counts
    FROM suspects
), carried AS (
    SELECT kept.*, coalesce(sum(dropped) FILTER (counts AND restarted_on <= periodend), 0) AS carried_over,
           count(*) FILTER (is_hidden AND restarted_on <= periodend) > 0 AS is_doubtful
    FROM kept LEFT JOIN restarts USING (ticker, indexname, duration) GROUP BY ALL
)
SELECT * EXCLUDE (began, has_both_signs) REPLACE (cumulativevalue + carried_over AS cumulativevalue) FROM carried
"""

LABEL_VARIANTS = f"""
WITH spellings AS (
    SELECT 'period_feed' AS feed, ticker, indexname, count(*) AS feed_rows FROM period_feed GROUP BY ALL
    UNION ALL SELECT 'day_feed', ticker, indexname, count(*) FROM day_feed GROUP BY ALL
)
SELECT *, first(ticker) OVER same_name AS usual_ticker, first(indexname) OVER same_name AS usual_indexname
FROM spellings WHERE {HAS_SERIES_KEYS}
WINDOW same_name AS (
    PARTITION BY feed, lower(trim(ticker, ' ')), lower(trim(indexname, ' ')) ORDER BY feed_rows DESC, ticker, indexname)
QUALIFY row_number() OVER same_name > 1
"""

PERIOD_END_CONVENTIONS = f"FROM {PERIOD_END_VOTES}"

PERIOD_GAPS = f"""
SELECT ticker, indexname, duration, lag(periodend) OVER series AS previous_end, periodend,
       (periodend - previous_end)::INT AS span_days, span_days - max_days AS excess_days
FROM (SELECT DISTINCT ticker, indexname, duration, periodend FROM period_feed WHERE {VALID_PERIOD_FILTER})
JOIN cadence_ranks USING (duration)
WINDOW series AS (PARTITION BY ticker, indexname, duration ORDER BY periodend) QUALIFY excess_days > 0
"""

DAY_GAPS = f"""
SELECT ticker, indexname, periodend + 1 AS gap_start, lead(periodend) OVER series - 1 AS gap_end,
       (gap_end - periodend)::INT AS missing_days
FROM {kept_days()} WINDOW series AS (PARTITION BY ticker, indexname ORDER BY periodend) QUALIFY missing_days > 0
"""

CADENCE_COVERAGE = f"""
WITH covered AS (
    SELECT ticker, indexname, duration, {CADENCE_RANK} AS rank, coalesce(max(periodend) - min(periodend), 0)::INT AS days
    FROM period_feed WHERE {HAS_SERIES_KEYS} AND rank < 999 GROUP BY ALL
)
SELECT ticker, indexname, first(duration ORDER BY rank) AS kept_duration, first(days ORDER BY rank) AS kept_days,
       first(duration ORDER BY days DESC, rank) AS widest_duration, max(days) AS widest_days
FROM covered GROUP BY ticker, indexname HAVING widest_days > kept_days
"""

CADENCE_RECONCILIATION = f"""
WITH shares AS {DAILY_RATES_BY_CADENCE}, finest AS (
    SELECT ticker, indexname, day, share AS finest_share FROM shares WHERE rank = finest_rank
)
SELECT ticker, indexname, duration, periodend, value AS reported_value,
       count(finest_share)::INT AS covered_days, sum(finest_share) AS spread_value,
       CASE WHEN value IS NULL OR covered_days < count(*) THEN 'incomplete'
            WHEN abs(spread_value - value) <= 0.01 * abs(value) THEN 'match' ELSE 'mismatch' END AS status
FROM shares LEFT JOIN finest USING (ticker, indexname, day)
WHERE rank > finest_rank GROUP BY ticker, indexname, duration, periodend, value
"""

FRESHNESS = f"""
WITH days AS (
    SELECT *, max(periodend) OVER () AS newest FROM {DAYS_WITH_UPDATES} WHERE {VALID_DAY_FILTER} AND value IS NOT NULL
)
SELECT ticker, indexname, max(periodend) AS last_day, (max(newest) - last_day)::INT AS days_behind,
       count(DISTINCT periodend) FILTER (periodend > newest - 30) AS recent_days,
       last(indexhealth ORDER BY periodend, releaseddate NULLS FIRST, indexhealth NULLS FIRST) AS indexhealth
FROM days GROUP BY ticker, indexname
"""
