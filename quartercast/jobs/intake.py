"""Ingestion jobs that split incoming rows into an accepted table and a quarantine table.

A single job writes both as the ``table=accepted`` and ``table=quarantine`` partitions of the output location,
so the input is read once, every row lands in exactly one table, and a rerun overwrites both together.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quartercast.functions.columns import all_not_null, quoted
from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.jobs.daily import publish_days
from quartercast.jobs.quarterly import publish_report
from quartercast.operators.deliveries import build_delivery_schema, parse_lines
from quartercast.operators.layout import standard_feed
from quartercast.operators.quality import get_validation_rules, with_validation_errors
from quartercast.schemas import BIGINT, DAY, FEED_SCHEMA, STRING, build_schema
from quartercast.sources.feeds import Reading, read_records
from quartercast.sources.filesystem import check_paths_disjoint, safe_overwrite_writer
from quartercast.sources.scratch import materialize

log = logging.getLogger(__name__)

_PARSED_LINES = build_schema(
    *build_schema(file_id=BIGINT, line_no=BIGINT),
    *FEED_SCHEMA,
    reason=STRING,
    line_text=STRING
)


@dataclass(frozen=True)
class IngestResult:
    """The accepted and quarantine tables written by an ingestion run."""

    accepted: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class ValidationResult(IngestResult):
    """The accepted and quarantine tables written by a validation run, plus the violation count per rule."""

    broken_rules: dict[str, int]


def _write_accepted_and_quarantined(
    df: DataFrame, is_accepted: Column, output: str
) -> None:
    table_name = F.when(is_accepted, "accepted").otherwise("quarantine")
    safe_overwrite_writer(df.withColumn("table", table_name), output).partitionBy(
        "table"
    ).parquet(output)


def _read_accepted_and_quarantined(
    spark: SparkSession, schema: StructType, output: str
) -> tuple[DataFrame, DataFrame]:
    stored = spark.read.schema(build_schema(*schema, table=STRING)).parquet(output)
    accepted, quarantine = (
        stored.filter(F.col("table") == name) for name in ("accepted", "quarantine")
    )
    return accepted.drop("table"), quarantine.drop("table")


def validate_feed(feed: DataFrame, output: str) -> ValidationResult:
    """Validate the feed's schema, then quarantine every row that fails a validation rule."""
    validated = with_validation_errors(standard_feed(feed))
    observation = Observation()
    rule_metrics = (
        F.count_if(F.col("problems").contains(rule)).alias(rule)
        for rule in get_validation_rules()
    )
    _write_accepted_and_quarantined(
        validated.observe(observation, *rule_metrics), F.col("problems") == "", output
    )
    violation_counts = dict.fromkeys(get_validation_rules(), 0) | observation.get
    log.info("rows per broken rule: %s", violation_counts)
    accepted, quarantine = _read_accepted_and_quarantined(
        feed.sparkSession, validated.schema, output
    )
    return ValidationResult(accepted.drop("problems"), quarantine, violation_counts)


def migrate_files(
    spark: SparkSession, source: str, output: str, **read_options: Unpack[Reading]
) -> ValidationResult:
    """Load CSV files of any dialect into a typed table, quarantining malformed lines with their file and raw text."""
    check_paths_disjoint(spark, source, output)
    records = read_records(spark, source, **read_options)
    corrupt_record = F.when(F.col("broken"), F.struct("file", "line_text")).alias(
        "_broken"
    )
    rows = records.select("record.*", corrupt_record)
    observation = Observation()
    _write_accepted_and_quarantined(
        rows.observe(observation, F.count("_broken").alias("broken_quoting")),
        F.isnull("_broken"),
        output,
    )
    violation_counts = {"broken_quoting": 0} | observation.get
    log.info("lines per broken rule: %s", violation_counts)
    accepted, quarantine = _read_accepted_and_quarantined(spark, rows.schema, output)
    return ValidationResult(
        accepted.drop("_broken"), quarantine.select("_broken.*"), violation_counts
    )


def ingest_deliveries(
    files: DataFrame,
    lines: DataFrame,
    output: str,
    types: Mapping[str, DataType] | None = None,
) -> IngestResult:
    """Write delivered lines as typed records, quarantining unparseable lines with their raw text and the reason.

    If ``types`` is given, even if empty, all extra columns are kept. They are typed by name and default to string.
    """
    parsed = parse_lines(
        files,
        lines,
        FEED_SCHEMA if types is None else build_delivery_schema(files, types),
    )
    parsed = parsed.withColumn(
        "line_text", F.when(all_not_null("reason"), F.col("line_text"))
    )
    _write_accepted_and_quarantined(parsed, F.isnull("reason"), output)
    return read_ingested(files.sparkSession, output, parsed.schema)


def read_ingested(
    spark: SparkSession, output: str, schema: StructType = _PARSED_LINES
) -> IngestResult:
    """Read the tables that ``ingest_deliveries`` wrote to ``output`` or its ``name=value`` partition directories."""
    records, skipped = _read_accepted_and_quarantined(spark, schema, output)
    return IngestResult(
        records.select(*map(quoted, schema.names)).drop("reason", "line_text"),
        skipped.select("file_id", "line_no", "reason", "line_text"),
    )


def summarize_ingestion(ingested: IngestResult) -> DataFrame:
    """Return per-file counts of loaded and skipped lines, plus aggregates over records with both a date and a value.

    Lines that match no listed file are quarantined but excluded from this summary.
    """
    is_usable = all_not_null("periodend", "value")
    skipped = ingested.quarantine.filter(F.col("reason") != "no_file")
    lines = ingested.accepted.unionByName(skipped, allowMissingColumns=True)
    return lines.groupBy("file_id").agg(
        F.count_if(F.isnull("reason")).alias("loaded_rows"),
        F.count("reason").alias("skipped_lines"),
        F.count_if(is_usable).alias("usable_rows"),
        F.max(F.when(is_usable, F.col("periodend"))).alias("last_periodend"),
        F.sum(F.when(is_usable, F.col("value"))).alias("value_sum"),
    )


def _parse_deliveries_as_feed(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the deliveries once into a materialized feed. Skipped lines become all-null rows, which both jobs ignore."""
    return materialize(parse_lines(files, lines).select(*FEED_SCHEMA.names))


def run_daily_from_deliveries(
    files: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Run the daily job on raw deliveries. A series can span multiple files and header changes."""
    return publish_days(_parse_deliveries_as_feed(files, lines), output).days


def run_quarterly_from_deliveries(
    files: DataFrame, lines: DataFrame, output: str, weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Run the quarterly job on raw deliveries. The report schema does not depend on the file headers."""
    candidate_day_lines = lines.filter(F.col("line_text").contains(DAY))
    return publish_report(
        _parse_deliveries_as_feed(files, candidate_day_lines), output, weight=weight
    ).report
