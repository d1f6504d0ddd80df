"""Backfill one quarter of a stored daily table, leaving all other partitions unchanged."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quartercast.functions.dates import quarter_start
from quartercast.operators.expansion import (
    expand_to_days,
    get_period_spans,
    spread_evenly,
)
from quartercast.schemas import DATE, SERIES_QUARTER_KEYS, build_schema
from quartercast.sources.filesystem import exists, contains_data, safe_overwrite_writer


def backfill_quarter(
    feed: DataFrame, updates: DataFrame, table_path: str, quarter: date
) -> DataFrame:
    """Rebuild the quarter starting on ``quarter`` from ``feed`` and ``updates``, and return the full table.

    The table is partitioned by quarter. If ``table_path`` has no data, the table is first built from ``feed``.
    A failed run leaves the published partition unchanged. If the quarter has no rows left, its partition is emptied.
    """
    if quarter.day != 1 or quarter.month % 3 != 1:
        raise ValueError(f"{quarter} is not the first day of a calendar quarter")
    spark = feed.sparkSession
    if not contains_data(spark, table_path):
        days = expand_to_days(feed).withColumn(
            "quarter_start", quarter_start("periodend")
        )
        safe_overwrite_writer(days, table_path).partitionBy("quarter_start").parquet(
            table_path
        )
    elif not exists(spark, f"{table_path}/_SUCCESS"):
        raise FileExistsError(f"{table_path} holds files, but no finished day table")

    quarter_end = (quarter + timedelta(days=92)).replace(day=1) - timedelta(days=1)
    combined_df = feed.unionByName(updates, allowMissingColumns=True)
    backfill_df = spread_evenly(
        get_period_spans(combined_df), between=(quarter, quarter_end)
    )
    # Dynamic partition overwrite stages the files and replaces the partition only after every task succeeds.
    observation = Observation()
    writer = (
        backfill_df.withColumn("quarter_start", F.lit(quarter))
        .observe(observation, F.count("*").alias("days"))
        .write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "quarter_start"
    ).parquet(table_path)
    if not observation.get.get("days"):
        partition_path = f"{table_path}/quarter_start={quarter}"
        safe_overwrite_writer(backfill_df.limit(0), partition_path).parquet(
            partition_path
        )
    return spark.read.schema(
        build_schema(*backfill_df.schema, quarter_start=DATE)
    ).parquet(table_path)


def summarize_quarters(days: DataFrame) -> DataFrame:
    """Return the row count and total value for each series and quarter in a stored daily table."""
    return days.groupBy(*SERIES_QUARTER_KEYS).agg(
        F.count("*").alias("day_rows"), F.sum("value").alias("quarter_total")
    )
