"""DuckDB SQL batch equivalents of the final results of ``plans.streams``."""

from quartercast.plans.deliveries_sql import TYPED_RECORDS
from quartercast.plans.shared_sql import (
    VALID_DAYS,
    DAYS_WITH_UPDATES,
    HAS_SERIES_KEYS,
    VALID_DAY_FILTER,
    QUARTER_COLUMNS,
    derived_days_sql,
    build_forecasts_sql,
    qualify_latest_version,
    kept_days,
)

INGEST_SUMMARY = f"""
WITH records AS (SELECT *, periodend IS NOT NULL AND value IS NOT NULL AS is_usable FROM ({TYPED_RECORDS}))
SELECT file_id, count(is_usable) AS loaded_rows, count(*) - loaded_rows AS skipped_lines,
       count(*) FILTER (is_usable) AS usable_rows, max(periodend) FILTER (is_usable) AS last_periodend,
       sum(value) FILTER (is_usable) AS value_sum
FROM feed_lines SEMI JOIN feed_files USING (file_id) LEFT JOIN records USING (file_id, line_no) GROUP BY file_id
"""

LATEST_DAYS = f"""
SELECT ticker, indexname, periodend, value, cumulativevalue, releaseddate
FROM {DAYS_WITH_UPDATES} WHERE {VALID_DAY_FILTER}
{qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value", "cumulativevalue")}
"""

DERIVED_DAYS = f"SELECT ticker, indexname, periodend, value, cumulativevalue FROM {derived_days_sql()}"

RUNNING_TOTALS = f"""
SELECT ticker, indexname, quarter_start, count(*) AS day_rows, max(periodend) AS last_day,
       sum(value) AS quarter_to_date_value, sum(value) / count(*) * max(days_in_quarter) AS simple_forecast
FROM {VALID_DAYS} GROUP BY ALL
"""

NOWCASTS = f"""
WITH history AS MATERIALIZED {build_forecasts_sql(kept_days())}, curves AS (
    SELECT ticker, indexname, n, min(curve) AS curve FROM history GROUP BY ALL
), history_ends AS (
    SELECT ticker, indexname, max(periodend) AS history_end FROM history GROUP BY ALL
), live AS (
    SELECT ticker, indexname, quarter_start, days_in_quarter, max(periodend) AS as_of_date, count(*) AS n,
           sum(value) AS qtd
    FROM {kept_days("day_updates")} GROUP BY ALL
)
SELECT ticker, indexname, quarter_start, as_of_date, n::INT AS day_of_quarter, qtd AS quarter_to_date_value,
       if(curve > 0, 0.7 * qtd / n * days_in_quarter + 0.3 * qtd / curve, qtd / n * days_in_quarter)
           AS hybrid_forecast
FROM live LEFT JOIN curves USING (ticker, indexname, n) LEFT JOIN history_ends USING (ticker, indexname)
WHERE history_end IS NULL OR quarter_start > history_end
"""

PUBLISHED_ESTIMATES = f"""
WITH days AS (
    SELECT *, {QUARTER_COLUMNS}, dense_rank() OVER (ORDER BY arrived_at, update_id) AS turn
    FROM day_updates WHERE {VALID_DAY_FILTER} AND value IS NOT NULL
), triggers AS (
    SELECT ticker, indexname, quarter_start, min(turn) AS trigger_turn, arg_min(update_id, turn) AS trigger_id,
           arg_min(periodend, turn) AS as_of_date
    FROM days WHERE month(periodend) % 3 = 0 GROUP BY ALL
), known AS (
    FROM days JOIN triggers USING (ticker, indexname, quarter_start) WHERE turn <= trigger_turn
    {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value")}
)
SELECT ticker, indexname, quarter_start, trigger_id AS update_id, as_of_date, count(*) AS known_days,
       sum(value) AS quarter_to_date_value, avg(value) * max(days_in_quarter) AS simple_forecast
FROM known GROUP BY ALL
"""

ARRIVALS = f"""
WITH once AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
           coalesce({VALID_DAY_FILTER} AND value IS NOT NULL, false) AS is_usable
    FROM day_updates
)
SELECT ticker, arrival_day, count(*) AS updates, count(*) FILTER (NOT is_usable) AS unusable,
       count(*) FILTER (is_usable AND arrival_day - periodend > 7) AS late,
       (max(arrival_day - periodend) FILTER (is_usable))::INT AS max_delay_days
FROM once GROUP BY ticker, arrival_day
"""

ARRIVAL_GAPS = f"""
SELECT ticker, indexname, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY ticker, indexname ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT ticker, indexname, arrived_at FROM day_updates WHERE {HAS_SERIES_KEYS})
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM day_updates)) > silent_from + INTERVAL 72 HOUR
"""
