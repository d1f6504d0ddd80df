"""Readers for the standard input tables, stored in a single folder as ``<name>.parquet``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quartercast.schemas import FEED_SCHEMA, TABLE_SCHEMAS

# Maximum input size per micro-batch, exceeded only when a single file is larger.
BATCH_BYTES = 64 << 30


def table_path(tables: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder of files."""
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def read_feeds(spark: SparkSession, tables: str, *names: str) -> DataFrame:
    """Union the feed columns of the named feed or update tables."""
    return reduce(
        DataFrame.union,
        (read_table(spark, tables, name).select(*FEED_SCHEMA.names) for name in names),
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that processes pending files in arrival order, in micro-batches of about ``batch_bytes``."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(
    spark: SparkSession, tables: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a streaming file source."""
    # Spark monitors folders and globs but not single files; the braces make the path a glob that matches either.
    return (
        stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(tables, f"{{{name}}}"))
    )
