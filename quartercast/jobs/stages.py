"""A resumable pipeline that runs the daily and quarterly jobs in sequence through intermediate files.

The daily stage finishes by writing a completion marker to its output directory with the signatures of its input
and output. Output without a matching marker is partially written or partially deleted and is never used.
"""

import json
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from quartercast.functions.forecasts import DEFAULT_WEIGHT, validate_weight
from quartercast.jobs.daily import run_daily
from quartercast.jobs.quarterly import publish_report
from quartercast.sources.feeds import (
    Reading,
    files_signature,
    is_single_file,
    read_written,
)
from quartercast.sources.filesystem import check_paths_disjoint, read_text, write_text

STAGES = ("daily", "quarterly", "both")
COMPLETION_MARKER = "_CONVERTED_FROM"


class UnfinishedStageError(RuntimeError):
    """Raised when the quarterly stage is requested before the daily stage has completed."""


def run_stages(
    spark: SparkSession,
    source: str,
    days_output: str,
    report_output: str,
    *,
    stage: str = "both",
    weight: float = DEFAULT_WEIGHT,
    quarantine: str | None = None,
    **read_options: Unpack[Reading],
) -> DataFrame:
    """Run one or both stages and return the output of the last one.

    With 'both', the daily stage is skipped if it already completed for the same input files and read options.
    """
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}, got {stage!r}")
    if is_single_file(days_output):
        raise ValueError(
            f"the stages hand over through a folder, but {days_output} names a single file"
        )
    validate_weight(weight)
    check_paths_disjoint(spark, source, days_output, report_output, quarantine)
    completed_signature = _read_completed_input_signature(spark, days_output)

    if stage == "quarterly":
        if completed_signature is None:
            raise UnfinishedStageError(
                f"{days_output} holds no finished day rows; run the daily stage first"
            )
    else:
        options = sorted(
            f"{name}={value}" for name, value in read_options.items() if value
        )
        signature = " ".join([files_signature(spark, source), *options])
        if stage == "daily" or completed_signature != signature:
            run_daily(spark, source, days_output, quarantine=quarantine, **read_options)
            marker = {"input": signature, "days": files_signature(spark, days_output)}
            write_text(spark, f"{days_output}/{COMPLETION_MARKER}", json.dumps(marker))

    days = read_written(spark, days_output)
    return (
        days
        if stage == "daily"
        else publish_report(days, report_output, weight=weight).report
    )


def _read_completed_input_signature(
    spark: SparkSession, days_output: str
) -> str | None:
    """Return the input signature from the completion marker, or None if the marker is missing or does not match the output."""
    marker = json.loads(read_text(spark, f"{days_output}/{COMPLETION_MARKER}") or "{}")
    return (
        marker["input"]
        if marker and marker["days"] == files_signature(spark, days_output)
        else None
    )
