"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


SERIES_KEYS = ("ticker", "indexname")
SERIES_DAY_KEYS = (*SERIES_KEYS, "periodend")
SERIES_QUARTER_KEYS = (*SERIES_KEYS, "quarter_start")
PERIOD_KEYS = (*SERIES_KEYS, "duration", "periodend")
REQUIRED_COLUMNS = (*PERIOD_KEYS, "value", "cumulativevalue")

# The ``duration`` value that identifies daily rows.
DAY = "Day"

FEED_SCHEMA = build_schema(
    ticker=STRING,
    indexname=STRING,
    duration=STRING,
    periodend=DATE,
    value=DOUBLE,
    cumulativevalue=DOUBLE,
    releaseddate=TIMESTAMP,
    yoychange=DOUBLE,
    indexhealth=STRING,
    remark=STRING,
)
UPDATES_SCHEMA = build_schema(
    *build_schema(update_id=BIGINT, arrived_at=TIMESTAMP), *FEED_SCHEMA
)
FEED_FILES_SCHEMA = build_schema(
    file_id=BIGINT,
    sender=STRING,
    file_name=STRING,
    arrived_at=TIMESTAMP,
    header_line=STRING,
    declared_rows=BIGINT,
)
FEED_LINES_SCHEMA = build_schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING)
OFFICIAL_TOTALS_SCHEMA = build_schema(
    ticker=STRING,
    indexname=STRING,
    quarter_end=DATE,
    official_value=DOUBLE,
    published_at=TIMESTAMP,
)
CADENCE_RANKS_SCHEMA = build_schema(duration=STRING, duration_rank=INT, max_days=INT)

TABLE_SCHEMAS = {
    "period_feed": FEED_SCHEMA,
    "day_feed": FEED_SCHEMA,
    "period_updates": UPDATES_SCHEMA,
    "day_updates": UPDATES_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "official_totals": OFFICIAL_TOTALS_SCHEMA,
    "cadence_ranks": CADENCE_RANKS_SCHEMA,
}


def get_feed_fields(*names: str) -> list[StructField]:
    """Return the named fields of the feed schema, in the order given."""
    return [FEED_SCHEMA[name] for name in names]
