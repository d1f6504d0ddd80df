"""DuckDB SQL equivalents of the results of ``plans.upkeep``, fully recomputed rather than updated incrementally."""

from quartercast.plans.shared_sql import (
    DAYS_WITH_UPDATES,
    VALID_PERIOD_FILTER,
    PERIODS_WITH_UPDATES,
    QUARTER_COLUMNS,
    QUARTER_START,
    derived_days_sql,
    build_forecasts_sql,
    qualify_latest_version,
    kept_days,
)

_PERIOD_KEY = "ticker, indexname, duration, periodend"
_QUARTER_KEY = "ticker, indexname, quarter_start"

REFRESHED_DAYS = f"""
SELECT ticker, indexname, periodend, value, cumulativevalue FROM {derived_days_sql(PERIODS_WITH_UPDATES)}
"""

REFRESHED_REPORT = f"""
WITH earlier AS (
    SELECT ticker, indexname, quarter_start, hybrid AS previous_forecast_value
    FROM {build_forecasts_sql(kept_days())} WHERE is_snapshot
)
SELECT ticker, indexname, quarter_start, periodend AS as_of_date, hybrid AS forecast_value,
       total AS original_value, previous_forecast_value
FROM {build_forecasts_sql(kept_days(DAYS_WITH_UPDATES))} LEFT JOIN earlier USING (ticker, indexname, quarter_start)
WHERE is_snapshot
"""

REWEIGHTED_REPORT = f"""
WITH first AS (
    SELECT {_QUARTER_KEY}, hybrid AS first_forecast_value FROM {build_forecasts_sql(kept_days())} WHERE is_snapshot
), second AS (
    SELECT {_QUARTER_KEY}, hybrid AS reweighted_forecast_value
    FROM {build_forecasts_sql(kept_days(), weight=0.25)} WHERE is_snapshot
)
SELECT {_QUARTER_KEY}, periodend AS as_of_date, 0.25::DOUBLE AS weight, hybrid AS forecast_value,
       total AS original_value, first_forecast_value, reweighted_forecast_value
FROM {build_forecasts_sql(kept_days(DAYS_WITH_UPDATES), weight=0.25)}
LEFT JOIN first USING ({_QUARTER_KEY}) LEFT JOIN second USING ({_QUARTER_KEY})
WHERE is_snapshot
"""

AUDITED_SERIES = f"""
WITH old AS (FROM {derived_days_sql()}), new AS (FROM {derived_days_sql(PERIODS_WITH_UPDATES)}),
quarters AS (
    SELECT ticker, indexname, {QUARTER_COLUMNS}, count(*) FILTER (old.value NOTNULL AND new.value ISNULL) AS lost,
           count(old.value) AS old_days, sum(old.value) AS old_sum, coalesce(sum(new.value), 0) AS new_sum
    FROM old FULL JOIN new USING (ticker, indexname, periodend) GROUP BY ALL
), audits AS (
    SELECT ticker, indexname, sum(lost)::BIGINT AS lost_days,
           count(*) FILTER (old_days = days_in_quarter AND abs(new_sum - old_sum) > 0.005 + 0.02 * abs(old_sum))
               AS moved_quarters,
           if(lost_days + moved_quarters > 0, 'held', 'published') AS status
    FROM quarters GROUP BY ticker, indexname
)
SELECT ticker, indexname, status, lost_days, moved_quarters,
       count(periodend) AS day_rows, max(periodend) AS last_day, sum(value) AS value_total
FROM audits LEFT JOIN (SELECT *, 'held' AS status FROM old UNION ALL SELECT *, 'published' FROM new)
USING (ticker, indexname, status) GROUP BY ALL
"""

UPSERTED_FEED = f"""
SELECT {_PERIOD_KEY}, value, cumulativevalue, releaseddate, yoychange, indexhealth, remark,
       CASE WHEN in_feed THEN 'kept' WHEN bool_or(in_feed) OVER (PARTITION BY {_PERIOD_KEY}) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, update_id IS NULL AS in_feed FROM {PERIODS_WITH_UPDATES} WHERE {VALID_PERIOD_FILTER})
{qualify_latest_version(_PERIOD_KEY, "releaseddate", "value", "cumulativevalue", "yoychange", "indexhealth", "remark", "in_feed")}
"""

BACKFILLED_QUARTERS = f"""
WITH days AS (
    FROM {derived_days_sql()} WHERE {QUARTER_START} <> DATE '2024-10-01'
    UNION ALL
    FROM {derived_days_sql(PERIODS_WITH_UPDATES)} WHERE {QUARTER_START} = DATE '2024-10-01'
)
SELECT ticker, indexname, {QUARTER_START} AS quarter_start, count(*) AS day_rows, sum(value) AS quarter_total
FROM days GROUP BY ALL
"""

RESTATEMENT_HISTORY = f"""
WITH releases AS (
    FROM {PERIODS_WITH_UPDATES} WHERE {VALID_PERIOD_FILTER} AND releaseddate IS NOT NULL
    {qualify_latest_version(f"{_PERIOD_KEY}, releaseddate", "value", "cumulativevalue")}
), changes AS (
    FROM releases WINDOW period AS (PARTITION BY {_PERIOD_KEY} ORDER BY releaseddate)
    QUALIFY row_number() OVER period = 1 OR value IS DISTINCT FROM lag(value) OVER period
         OR cumulativevalue IS DISTINCT FROM lag(cumulativevalue) OVER period
)
SELECT {_PERIOD_KEY}, (row_number() OVER versions)::INT AS version_no, value, cumulativevalue,
       releaseddate AS valid_from, lead(releaseddate) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY {_PERIOD_KEY} ORDER BY releaseddate)
"""
