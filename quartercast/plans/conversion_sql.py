"""DuckDB reference queries for ``plans.conversion``."""

from quartercast.plans.shared_sql import (
    HAS_SERIES_KEYS,
    VALID_PERIOD_FILTER,
    QUARTER_START,
    CADENCE_RANK,
    derived_days_sql,
    qualify_latest_version,
    spans,
)

DAY_ROWS = f"FROM {derived_days_sql()}"

FEED_WITH_DAY_ROWS = f"FROM period_feed UNION ALL BY NAME {DAY_ROWS}"

CHART_POINTS = f"""
SELECT periodend::TIMESTAMP AS periodend, cumulativevalue, concat_ws('-', ticker, indexname) AS ticker_index
FROM ({FEED_WITH_DAY_ROWS}) WHERE duration = 'Day'
"""

PLANNED_ROW_COUNTS = f"""
WITH written AS (
    SELECT ticker, count(DISTINCT indexname) AS series, count(*) AS days,
           count(DISTINCT (indexname, {QUARTER_START})) FILTER (month(periodend) % 3 = 0) AS reports
    FROM {derived_days_sql()} GROUP BY ticker
)
SELECT ticker, count(*) AS feed_rows, count(DISTINCT indexname) AS series_count,
       series_count - coalesce(max(series), 0) AS empty_series,
       coalesce(max(days), 0) AS day_rows, coalesce(max(reports), 0) AS report_rows
FROM period_feed LEFT JOIN written USING (ticker) WHERE {HAS_SERIES_KEYS} GROUP BY ticker
"""

EXPORTED_FEED = "SELECT * FROM period_feed"

FINEST_CADENCE = f"""
SELECT ticker, indexname, duration, {CADENCE_RANK} AS duration_rank FROM period_feed
QUALIFY row_number() OVER (PARTITION BY ticker, indexname ORDER BY duration_rank, duration NULLS FIRST) = 1
"""

FINEST_ROWS = f"SELECT * FROM period_feed SEMI JOIN ({FINEST_CADENCE}) USING (ticker, indexname, duration)"

FINEST_ROWS_CUSTOM_RANKING = """
WITH chosen AS (
    SELECT ticker, indexname, duration FROM period_feed LEFT JOIN cadence_ranks USING (duration)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, indexname ORDER BY coalesce(duration_rank, 999), duration NULLS FIRST) = 1
)
SELECT * FROM period_feed SEMI JOIN chosen USING (ticker, indexname, duration)
"""

DURATION_PROFILE = f"""
WITH chosen AS (SELECT ticker, indexname, duration AS finest FROM ({FINEST_CADENCE}))
SELECT duration, {CADENCE_RANK} AS duration_rank, count(*) AS feed_rows,
       count(DISTINCT (ticker, indexname)) AS series_count,
       count(DISTINCT (ticker, indexname)) FILTER (duration IS NOT DISTINCT FROM finest) AS chosen_series
FROM period_feed JOIN chosen USING (ticker, indexname) GROUP BY duration
"""

PERIOD_SPANS = f"""
SELECT ticker, indexname, duration, span_start, period_end - 1 AS span_end, days::INT AS days_in_period,
       period_value / days AS daily_value, opening AS opening_cumulative
FROM {spans()}
"""

DAILY_RATES_BY_CADENCE = f"""(
WITH kept AS (
    SELECT *, {CADENCE_RANK} AS rank FROM period_feed WHERE {VALID_PERIOD_FILTER} AND rank < 999
    {qualify_latest_version("ticker, indexname, duration, periodend", "releaseddate", "value")}
), measured AS (
    SELECT *, min(rank) OVER (PARTITION BY ticker, indexname) AS finest_rank,
           periodend - lag(periodend) OVER (PARTITION BY ticker, indexname, duration ORDER BY periodend) AS days
    FROM kept
)
SELECT ticker, indexname, duration, rank, finest_rank, periodend, value, value / days AS share,
       periodend - unnest(generate_series(1, days))::INT AS day
FROM measured)"""

SPLICED_DAYS = f"""
SELECT ticker, indexname, day AS periodend, arg_min(duration, rank) AS source_duration,
       arg_min(share, rank) AS value
FROM {DAILY_RATES_BY_CADENCE} WHERE share IS NOT NULL GROUP BY ticker, indexname, day
"""

_DAY_COLUMNS = "ticker, indexname, periodend, value, cumulativevalue"

EVENLY_SPREAD_DAYS = f"SELECT {_DAY_COLUMNS} FROM {derived_days_sql()}"

DAYS_CUSTOM_RANKING = (
    f"SELECT {_DAY_COLUMNS} FROM {derived_days_sql(f'({FINEST_ROWS_CUSTOM_RANKING})')}"
)

PERIOD_END_VOTES = f"""(
SELECT ticker, indexname, count(*) FILTER (votes AND day(periodend) = 1) AS day_after_ends,
       count(*) FILTER (votes AND day(periodend + 1) = 1) AS last_day_ends,
       count(*) FILTER (duration = 'Week' AND dayname(periodend) = 'Monday') AS day_after_weeks,
       count(*) FILTER (duration = 'Week' AND dayname(periodend) = 'Sunday') AS last_day_weeks,
       CASE sign(coalesce(nullif(last_day_ends - day_after_ends, 0), last_day_weeks - day_after_weeks))
            WHEN 1 THEN 'last_day' WHEN -1 THEN 'day_after' ELSE 'unknown' END AS convention
FROM (SELECT DISTINCT ticker, indexname, duration, periodend, duration IN ('Month', 'Quarter', 'Year') AS votes
      FROM period_feed WHERE {HAS_SERIES_KEYS})
GROUP BY ALL)"""

CALENDAR_ALIGNED_DAYS = f"""
SELECT ticker, indexname, periodend + (convention = 'last_day')::INT AS periodend, value, cumulativevalue
FROM {derived_days_sql()} JOIN {PERIOD_END_VOTES} USING (ticker, indexname)
"""
