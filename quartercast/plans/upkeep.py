"""Jobs that incrementally maintain stored tables from the update tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs import audit, backfill, refresh, upsert
from quartercast.operators import versions
from quartercast.schemas import SERIES_QUARTER_KEYS
from quartercast.sources.scratch import save_table, create_scratch_folder
from quartercast.sources.tables import read_feeds, read_table


def _read_periods_and_updates(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "period_feed"), read_table(
        spark, tables, "period_updates"
    )


def daily_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build the day table from the period feed, then merge new, late and corrected periods into it."""
    return refresh.refresh_day_table(
        *_read_periods_and_updates(spark, tables), create_scratch_folder(spark, "days")
    )


def report_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build the report from the day feed, merge the updates, and return the current and previous forecasts."""
    feed = read_table(spark, tables, "day_feed")
    updates = read_table(spark, tables, "day_updates")
    report = refresh.refresh_report(
        feed, updates, create_scratch_folder(spark, "report")
    )
    return report.select(
        *SERIES_QUARTER_KEYS,
        "as_of_date",
        "forecast_value",
        "original_value",
        "previous_forecast_value",
    )


def report_reweight_job(
    spark: SparkSession, tables: str, weight: float = 0.25
) -> DataFrame:
    """Build the report, republish it with a new blend weight, then refresh it using that stored weight."""
    location = create_scratch_folder(spark, "report")
    feed = read_table(spark, tables, "day_feed")
    refresh.refresh_report(feed, None, location)
    refresh.reweight_report(spark, location, weight)
    report = refresh.refresh_report(
        feed, read_table(spark, tables, "day_updates"), location
    )
    value_columns = (
        "forecast_value",
        "original_value",
        "first_forecast_value",
        "reweighted_forecast_value",
    )
    report = report.withColumnRenamed("previous_forecast_value", "first_forecast_value")
    return report.select(*SERIES_QUARTER_KEYS, "as_of_date", "weight", *value_columns)


def audited_publish_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the day table and its updates, holding back series that would lose days or restate a complete quarter."""
    return audit.publish_audited(
        *_read_periods_and_updates(spark, tables),
        create_scratch_folder(spark, "audited"),
    )


def period_feed_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Store the period feed, then upsert the updates, keeping the latest version of each period."""
    return upsert.upsert_feed(
        *_read_periods_and_updates(spark, tables), create_scratch_folder(spark, "feed")
    )


def quarter_backfill(
    spark: SparkSession, tables: str, quarter: date = date(2024, 10, 1)
) -> DataFrame:
    """Write the day table partitioned by quarter, backfill one quarter with the updates, and summarize the result."""
    location = f"{create_scratch_folder(spark, 'backfill')}/days"
    days = backfill.backfill_quarter(
        *_read_periods_and_updates(spark, tables), location, quarter
    )
    return backfill.summarize_quarters(days)


def restatement_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store every published version of each period with its validity interval (SCD Type 2)."""
    history = versions.build_restatement_history(
        read_feeds(spark, tables, "period_feed", "period_updates")
    )
    return save_table(history, f"{create_scratch_folder(spark, 'history')}/versions")
