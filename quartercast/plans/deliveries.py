"""Queries that ingest delivered CSV files into typed records, daily rows and reports."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs import intake
from quartercast.operators import deliveries
from quartercast.schemas import BIGINT, DOUBLE, FEED_SCHEMA
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import read_table


def _read_files_and_lines(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "feed_files"), read_table(
        spark, tables, "feed_lines"
    )


def csv_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest deliveries with differing headers into one typed table, quarantining malformed lines."""
    output_dir = create_scratch_folder(spark, "ingest")
    return intake.ingest_deliveries(
        *_read_files_and_lines(spark, tables), f"{output_dir}/lines"
    ).accepted


def extra_column_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest deliveries with extra sender columns, returning batch and panel_share as typed columns."""
    output_dir = create_scratch_folder(spark, "ingest")
    extra_types = {"batch": BIGINT, "panel_share": DOUBLE}
    df = intake.ingest_deliveries(
        *_read_files_and_lines(spark, tables), f"{output_dir}/lines", extra_types
    ).accepted
    return df.select("file_id", "line_no", *FEED_SCHEMA.names, *extra_types)


def csv_to_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job on raw deliveries."""
    output_dir = create_scratch_folder(spark, "daily")
    return intake.run_daily_from_deliveries(
        *_read_files_and_lines(spark, tables), f"{output_dir}/days"
    )


def csv_to_report_job(
    spark: SparkSession, tables: str, weight: float = 0.25
) -> DataFrame:
    """Run the quarterly job on raw deliveries, with a default blend weight that favours the seasonal forecast."""
    output_dir = create_scratch_folder(spark, "quarterly")
    return intake.run_quarterly_from_deliveries(
        *_read_files_and_lines(spark, tables), f"{output_dir}/report", weight
    )


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each file's column types as if it were read without an explicit schema."""
    return deliveries.infer_column_types(*_read_files_and_lines(spark, tables))


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Detect incomplete and duplicate file deliveries."""
    return deliveries.audit_deliveries(*_read_files_and_lines(spark, tables))


def header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Detect deliveries whose header differs from the sender's previous one."""
    return deliveries.detect_header_drift(read_table(spark, tables, "feed_files"))
