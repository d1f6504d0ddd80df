"""DuckDB SQL equivalents of the queries in ``plans.deliveries``."""

from quartercast.plans.shared_sql import derived_days_sql, report

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_PARSEABLE_LINES = f"""(
SELECT file_id, line_no, string_split(lower(header_line), ',') AS names,
       [nullif(CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}')] AS fields
FROM feed_lines JOIN feed_files USING (file_id)
WHERE line_text NOT IN ('', header_line) AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'))"""


def _text_column_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')] AS {name}"


def _typed_column_sql(name: str, pattern: str, sql_type: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {sql_type}) END AS {name}"


TYPED_RECORDS = f"""
SELECT file_id, line_no, {_text_column_sql("ticker")}, {_text_column_sql("indexname")}, {_text_column_sql("duration")},
       {_typed_column_sql("periodend", f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?", "DATE")},
       {_typed_column_sql("value", _NUMBER_PATTERN, "DOUBLE")}, {_typed_column_sql("cumulativevalue", _NUMBER_PATTERN, "DOUBLE")},
       {_typed_column_sql("releaseddate", f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")},
       {_typed_column_sql("yoychange", _NUMBER_PATTERN, "DOUBLE")}, {_text_column_sql("indexhealth")}, {_text_column_sql("remark")}
FROM {_PARSEABLE_LINES}
"""

RECORDS_WITH_EXTRA_COLUMNS = f"""
FROM ({TYPED_RECORDS}) JOIN (
    SELECT file_id, line_no, {_typed_column_sql("batch", "[+-]?[0-9]+", "BIGINT")}, {_typed_column_sql("panel_share", _NUMBER_PATTERN, "DOUBLE")}
    FROM {_PARSEABLE_LINES}
) USING (file_id, line_no)
"""

DELIVERED_DAY_ROWS = (
    f"WITH records AS ({TYPED_RECORDS}) FROM {derived_days_sql('records')}"
)

DELIVERED_REPORT = f"WITH records AS ({TYPED_RECORDS}) {report('records', weight=0.25)}"

COLUMN_TYPES = rf"""
WITH headers AS (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
    FROM (SELECT file_id, string_split(header_line, ',') AS names FROM feed_files)
), cells AS (
    SELECT headers.*, fields[column_no] AS cell FROM headers LEFT JOIN {_PARSEABLE_LINES} USING (file_id)
)
SELECT file_id, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_NUMBER_PATTERN}')) THEN 'double'
            WHEN count(try_cast(cell AS DATE)) < count(cell) THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '{_DATE_PATTERN}')) THEN 'date'
            WHEN bool_and(regexp_full_match(cell, '{_DATE_PATTERN}( {_TIME_PATTERN})?')) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_fields
FROM cells GROUP BY file_id, column_no, column_name
"""

DELIVERY_AUDIT = """
WITH contents AS (
    SELECT file_id, sender, header_line, arrived_at, declared_rows, count(line_no) AS lines,
           count(*) FILTER (line_text NOT IN ('', header_line)) AS received_rows,
           list(line_text ORDER BY line_no) AS content
    FROM feed_files LEFT JOIN feed_lines USING (file_id) GROUP BY ALL
)
SELECT file_id, received_rows, declared_rows - received_rows AS missing_rows,
       CASE WHEN lines > 0 THEN nullif(first_value(file_id) OVER copies, file_id) END AS duplicate_of
FROM contents WINDOW copies AS (PARTITION BY sender, header_line, content ORDER BY arrived_at, file_id)
"""

HEADER_DRIFT = """
WITH pairs AS (
    SELECT file_id, sender, lag(file_id) OVER by_sender AS previous_file_id,
           string_split(lower(header_line), ',') AS later,
           string_split(lower(lag(header_line) OVER by_sender), ',') AS earlier
    FROM feed_files WINDOW by_sender AS (PARTITION BY sender ORDER BY arrived_at, file_id)
)
SELECT file_id, sender, previous_file_id,
       array_to_string(list_sort(list_distinct([n FOR n IN later IF n NOT IN earlier])), ',') AS added,
       array_to_string(list_sort(list_distinct([n FOR n IN earlier IF n NOT IN later])), ',') AS removed,
       list_filter(later, lambda n, i: n IN earlier AND list_position(later, n) = i)
           <> list_filter(earlier, lambda n, i: n IN later AND list_position(earlier, n) = i) AS reordered
FROM pairs WHERE later <> earlier
"""
