"""DuckDB SQL fragments shared by the ``_sql`` modules. They favour direct implementations over performance."""

LISTED_CADENCES = "['Week', 'Month', 'Quarter', 'Year', 'Mid-month', 'Custom Quarter']"
CADENCE_RANK = f"coalesce(list_position({LISTED_CADENCES}, duration) - 1, 999)"
HAS_SERIES_KEYS = "ticker IS NOT NULL AND indexname IS NOT NULL"
VALID_DAY_FILTER = f"duration = 'Day' AND {HAS_SERIES_KEYS} AND periodend IS NOT NULL"
VALID_PERIOD_FILTER = (
    f"{HAS_SERIES_KEYS} AND duration IS NOT NULL AND periodend IS NOT NULL"
)
QUARTER_START = "date_trunc('quarter', periodend)::DATE"
QUARTER_END = f"({QUARTER_START} + INTERVAL 3 MONTH)::DATE - 1"
QUARTER_COLUMNS = f"""{QUARTER_START} AS quarter_start, {QUARTER_END} AS quarter_end,
    ({QUARTER_END} - {QUARTER_START} + 1)::INT AS days_in_quarter"""

PERIODS_WITH_UPDATES = "(FROM period_feed UNION ALL BY NAME FROM period_updates)"
DAYS_WITH_UPDATES = "(FROM day_feed UNION ALL BY NAME FROM day_updates)"
VALID_DAYS = f"(SELECT *, {QUARTER_COLUMNS} FROM day_feed WHERE {VALID_DAY_FILTER})"

ALL_QUARTERS = "true"
EARLIER_QUARTERS = "peer.quarter_start < own.quarter_start"
IS_SCORABLE = "total <> 0 AND has_first_day AND has_last_day"


def qualify_latest_version(keys: str, *version_columns: str) -> str:
    """Build a QUALIFY clause that keeps the latest version of each key, ranking nulls lowest."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in version_columns)
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def kept_days(feed: str = "day_feed") -> str:
    """Build a subquery for the latest release with a non-null value per series and day, with quarter columns."""
    return f"""(
    SELECT *, {QUARTER_COLUMNS} FROM {feed} WHERE {VALID_DAY_FILTER} AND value IS NOT NULL
    {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value")})"""


def spans(feed: str = "period_feed") -> str:
    """Build a subquery for the periods to expand to days, with the previous period's end date and running total."""
    return f"""(
    WITH chosen AS (
        SELECT ticker, indexname, duration FROM {feed}
        QUALIFY row_number() OVER (PARTITION BY ticker, indexname ORDER BY {CADENCE_RANK}, duration NULLS FIRST) = 1
    ), kept AS (
        SELECT * FROM {feed} AS feed JOIN chosen USING (ticker, indexname, duration)
        WHERE periodend IS NOT NULL
        {qualify_latest_version("ticker, indexname, periodend", "releaseddate", "value", "cumulativevalue")}
    )
    SELECT ticker, indexname, duration, value AS period_value, periodend AS period_end,
           lag(periodend) OVER series AS span_start, period_end - span_start AS days,
           coalesce(lag(cumulativevalue) OVER series, 0) AS opening
    FROM kept WINDOW series AS (PARTITION BY ticker, indexname ORDER BY periodend)
    QUALIFY span_start IS NOT NULL)"""


def derived_days_sql(feed: str = "period_feed") -> str:
    """Build a subquery that expands periods to daily rows in the ten-column feed schema."""
    return f"""(
    SELECT ticker, indexname, 'Day' AS duration, span_start + (k - 1)::INT AS periodend,
           period_value / days AS value, opening + k * (period_value / days) AS cumulativevalue,
           NULL::TIMESTAMPTZ AS releaseddate, NULL::DOUBLE AS yoychange,
           NULL::VARCHAR AS indexhealth, NULL::VARCHAR AS remark
    FROM (SELECT *, unnest(generate_series(1, days)) AS k FROM {spans(feed)}))"""


def build_forecasts_sql(
    days_sql: str = VALID_DAYS,
    peers: str = ALL_QUARTERS,
    ties: tuple[str, ...] = ("value",),
    weight: float = 0.7,
) -> str:
    """Build a subquery that adds the row number ``n``, ``qtd``, ``total``, ``curve`` and forecasts to ``days_sql``.

    The ``peers`` predicate selects the quarters used for the seasonal curve.
    """
    order_by = ", ".join(f"{column} NULLS FIRST" for column in ("periodend", *ties))
    return f"""(
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_id,
               row_number() OVER (PARTITION BY ticker, indexname, quarter_start ORDER BY {order_by}) AS n
        FROM {days_sql}
    ), summed AS MATERIALIZED (
        SELECT *, sum(value) OVER (quarter ORDER BY n) AS qtd,
               CASE WHEN {HAS_SERIES_KEYS} AND periodend IS NOT NULL THEN sum(value) OVER quarter END AS total,
               bool_or(periodend = quarter_start) OVER quarter AS has_first_day,
               bool_or(periodend = quarter_end) OVER quarter AS has_last_day,
               n = min(n) FILTER (periodend >= quarter_start + INTERVAL 2 MONTH) OVER quarter AS is_snapshot
        FROM numbered WINDOW quarter AS (PARTITION BY ticker, indexname, quarter_start)
    ), curves AS (
        SELECT own.row_id, avg(peer.qtd / nullif(peer.total, 0)) AS curve,
               count(peer.qtd / nullif(peer.total, 0)) AS ratios, count(peer.quarter_start) AS peer_quarters
        FROM summed AS own JOIN summed AS peer USING (ticker, indexname, n) WHERE {peers} GROUP BY ALL
    )
    SELECT *, qtd / n * days_in_quarter AS simple, CASE WHEN curve > 0 THEN qtd / curve END AS seasonal,
           CASE WHEN curve > 0 THEN {weight}::DOUBLE * simple + (1 - {weight}::DOUBLE) * seasonal
                ELSE simple END AS hybrid
    FROM summed LEFT JOIN curves USING (row_id))"""


def all_row_forecasts_sql(feed: str, weight: float = 0.7) -> str:
    """Apply ``build_forecasts_sql`` to all Day rows, breaking same-day ties on all non-key feed columns."""
    tie_breakers = (
        "value",
        "cumulativevalue",
        "releaseddate",
        "yoychange",
        "indexhealth",
        "remark",
    )
    return build_forecasts_sql(
        f"(SELECT *, {QUARTER_COLUMNS} FROM {feed} WHERE duration = 'Day')",
        ties=tie_breakers,
        weight=weight,
    )


def report(feed: str, weight: float = 0.7) -> str:
    """Build the mid-quarter report query for a day feed."""
    return f"""
    SELECT ticker, 'Est. Quarter' AS duration, quarter_end::VARCHAR AS periodend, indexname,
           hybrid AS forecast_value, total AS original_value,
           cumulativevalue - qtd + hybrid AS forecast_cumulativevalue,
           cumulativevalue AS original_cumulativevalue, 'QTD Forecast' AS comment,
           round((hybrid - total) / nullif(total, 0), 4) AS forecast_error_percentage,
           releaseddate, yoychange, indexhealth
    FROM {all_row_forecasts_sql(feed, weight)} WHERE is_snapshot"""
