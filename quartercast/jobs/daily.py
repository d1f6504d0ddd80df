"""Daily job that converts a mixed-frequency feed into daily rows with the feed's schema."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from quartercast.operators.expansion import (
    get_period_spans,
    compute_planned_row_counts,
    spread_evenly,
)
from quartercast.operators.layout import (
    as_feed_rows,
    chart_points,
    standard_feed,
    with_day_rows,
)
from quartercast.sources.feeds import (
    Reading,
    load_feed,
    read_feed,
    read_records,
    write_feed,
)
from quartercast.sources.filesystem import check_paths_disjoint
from quartercast.sources.scratch import cached


@dataclass(frozen=True)
class DailyOutput:
    """Outputs of a daily run, read back from the written files."""

    days: DataFrame
    chart: DataFrame | None = None


def run_daily(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    chart_output: str | None = None,
    ranking: DataFrame | None = None,
    quarantine: str | None = None,
    **read_options: Unpack[Reading],
) -> DailyOutput:
    """Convert the feed at ``input_path`` into daily rows and overwrite ``output`` with them.

    If ``chart_output`` is set, cumulative chart points for each series are written to that path.
    ``ranking`` is a table of ``duration`` and ``duration_rank`` that overrides the default ranking.
    Unless ``quarantine`` is set, a CSV line with malformed quoting fails the run before anything is overwritten.
    """
    check_paths_disjoint(spark, input_path, output, chart_output, quarantine)
    feed = load_feed(spark, input_path, quarantine=quarantine, **read_options)
    return publish_days(feed, output, chart_output=chart_output, ranking=ranking)


def publish_days(
    feed: DataFrame,
    output: str,
    *,
    chart_output: str | None = None,
    ranking: DataFrame | None = None,
) -> DailyOutput:
    """Convert a feed DataFrame into daily rows and write them. See ``run_daily`` for the options."""
    standardized_df = standard_feed(feed)
    spans_df = get_period_spans(standardized_df, ranking)
    daily_df = spread_evenly(spans_df)
    if not chart_output:
        return DailyOutput(write_feed(as_feed_rows(daily_df, feed.schema), output))
    # There are far fewer spans than daily rows, so cache the spans and expand them once per output.
    with cached(spans_df):
        published_df = write_feed(as_feed_rows(daily_df, feed.schema), output)
        return DailyOutput(
            published_df,
            write_feed(
                chart_points(with_day_rows(standardized_df, daily_df)), chart_output
            ),
        )


def dry_run(
    spark: SparkSession,
    input_path: str,
    *,
    ranking: DataFrame | None = None,
    skip_broken: bool = False,
    **read_options: Unpack[Reading],
) -> DataFrame:
    """Validate the feed's columns and return the per-ticker row counts that both jobs would read and write.

    Nothing is written. ``skip_broken`` excludes the malformed lines that a run with ``quarantine`` would reject.
    """
    if skip_broken:
        feed = (
            read_records(spark, input_path, **read_options)
            .filter("not broken")
            .select("record.*")
        )
    else:
        feed = read_feed(spark, input_path, **read_options)
    return compute_planned_row_counts(standard_feed(feed), ranking)
