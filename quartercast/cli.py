"""The command line: one subcommand per job, and one that runs any ready-made query."""

import argparse
import itertools
import logging
import posixpath
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, StructType

from quartercast.functions.forecasts import DEFAULT_WEIGHT
from quartercast.jobs import (
    audit,
    backfill,
    daily,
    intake,
    learning,
    quarterly,
    refresh,
    stages,
    upsert,
)
from quartercast.operators.layout import standard_feed
from quartercast.plans.catalog import QUERIES, get_query_description
from quartercast.session import session_builder
from quartercast.sources.csv_files import Dialect
from quartercast.sources.deliveries import read_deliveries
from quartercast.sources.feeds import (
    Reading,
    load_feed,
    read_feed,
    watch_feed,
    write_feed,
)
from quartercast.sources.filesystem import check_paths_disjoint
from quartercast.sources.store import Store
from quartercast.sources.tables import BATCH_BYTES
from quartercast.streaming.catalog import STREAM_JOBS
from quartercast.streaming.feeds import ingest_folder_stream
from quartercast.streaming.sink import run_available_now, run_at_interval

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_PREVIEW_ROWS = 50
_INPUT_OPTIONS = ("input", "updates", "history", "ranking")
_OUTPUT_OPTIONS = ("output", "chart_output", "full_output", "days", "store", "model")
_REFRESH_HANDLERS = {
    "feed": upsert.upsert_feed,
    "days": refresh.refresh_day_table,
    "report": refresh.refresh_report,
}


def _check_path_overlap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refuse a command of which any two locations overlap, before it reads or replaces anything."""
    quarantines = (
        _get_quarantine_path(options, name)
        for name in ("input", "updates")
        if name in options
    )
    check_paths_disjoint(
        spark, *map(vars(options).get, _INPUT_OPTIONS + _OUTPUT_OPTIONS), *quarantines
    )


def _get_quarantine_path(options: argparse.Namespace, name: str) -> str | None:
    """Where the broken lines of the option ``name`` go: for any but the input, beside the quarantine by that name."""
    quarantine = vars(options).get("quarantine")
    if not quarantine or name == "input":
        return quarantine
    folder, last = posixpath.split(quarantine.rstrip("/"))
    return posixpath.join(folder, f"{name}-{last}")


def _load_feed_from_options(
    spark: SparkSession, options: argparse.Namespace, name: str = "input"
) -> DataFrame:
    reading = Reading(
        types=_parse_column_types(options), dialect=_build_dialect(options)
    )
    return standard_feed(
        load_feed(
            spark,
            getattr(options, name),
            quarantine=_get_quarantine_path(options, name),
            **reading,
        )
    )


def _build_dialect(options: argparse.Namespace) -> Dialect | None:
    if options.escape is None and options.multiline is None:
        return None
    return Dialect(options.escape or Dialect.escape, bool(options.multiline))


def _parse_column_types(options: argparse.Namespace) -> dict[str, DataType] | None:
    return options.types and {
        field.name: field.dataType for field in StructType.fromDDL(options.types)
    }


def _build_read_options(options: argparse.Namespace) -> Reading:
    schema = options.schema and StructType.fromDDL(options.schema)
    return Reading(
        schema=schema,
        types=_parse_column_types(options),
        dialect=_build_dialect(options),
    )


def _load_ranking(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if not options.ranking:
        return None
    return read_feed(spark, options.ranking).selectExpr(
        "duration", "int(duration_rank) as duration_rank"
    )


def _run_stream(writer: DataStreamWriter, options: argparse.Namespace) -> None:
    if options.every:
        run_at_interval(writer, options.every)
    else:
        run_available_now(writer)


def _show_dry_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the total and then every ticker, largest first. Rows are fetched one partition at a time."""
    ranking = _load_ranking(spark, options)
    skip_broken = bool(options.quarantine)
    counts = daily.dry_run(
        spark,
        options.input,
        ranking=ranking,
        skip_broken=skip_broken,
        **_build_read_options(options),
    )
    totals = (
        counts.rollup("ticker")
        .sum()
        .toDF(*counts.columns)
        .orderBy("feed_rows", "ticker", ascending=[False, True])
    )
    for row in itertools.chain(
        [counts.columns], totals.fillna({"ticker": "(all)"}).toLocalIterator()
    ):
        print("|" + "".join(f"{field:>14} |" for field in row))


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a feed of mixed cadences into day rows that keep every period's total."""
    daily.run_daily(
        spark,
        options.input,
        options.output,
        chart_output=options.chart_output,
        ranking=_load_ranking(spark, options),
        quarantine=options.quarantine,
        **_build_read_options(options),
    )


def _quarterly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the mid-quarter report of a day-level feed."""
    quarterly.run_quarterly(
        spark,
        options.input,
        options.output,
        timeline_output=options.full_output,
        weight=options.weight,
        quarantine=options.quarantine,
        **_build_read_options(options),
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily and the quarterly stage in a row, resuming from finished day rows."""
    stages.run_stages(
        spark,
        options.input,
        options.days,
        options.output,
        stage=options.stage,
        weight=options.weight,
        quarantine=options.quarantine,
        **_build_read_options(options),
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay both jobs at every past mid-quarter, from only the periods published by then."""
    quarterly.run_replay(
        spark,
        options.input,
        options.output,
        weight=options.weight,
        quarantine=options.quarantine,
        **_build_read_options(options),
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take CSV files of any dialect over into a typed table, and set broken lines aside."""
    migrated = intake.migrate_files(
        spark, options.input, options.output, **_build_read_options(options)
    )
    for rule, lines in migrated.broken_rules.items():
        print(f"{rule}: {lines}")


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort a feed into a clean table and a quarantine, and count the rows that break each rule."""
    for rule, rows in intake.validate_feed(
        _load_feed_from_options(spark, options), options.output
    ).broken_rules.items():
        print(f"{rule}: {rows}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read a folder of CSV files with differing headers into one typed table and a quarantine."""
    intake.ingest_deliveries(
        *read_deliveries(spark, options.input),
        options.output,
        _parse_column_types(options),
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like ingest, but take in only the files that have landed since the last run."""
    _run_stream(
        ingest_folder_stream(spark, options.input, options.output, options.batch_bytes),
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current with the files that land in a folder."""
    job = STREAM_JOBS[options.table]
    schema = StructType.fromDDL(options.schema) if options.schema else job.reads
    rows = watch_feed(
        spark,
        options.input,
        schema,
        dialect=_build_dialect(options),
        batch_bytes=options.batch_bytes,
    )
    history = (
        _load_feed_from_options(spark, options, "history") if options.history else None
    )
    _run_stream(
        job.writer(standard_feed(rows), options.store, history, options.weight), options
    )
    if options.output:
        write_feed(Store(spark, options.store).read(job.table), options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge updates into a stored feed, day table or report; a new store is started from the input."""
    if options.weight is not None and options.table != "report":
        raise ValueError("only the report holds a blend and takes a weight")
    feed = _load_feed_from_options(spark, options)
    updates = _load_feed_from_options(spark, options, "updates")
    blending = {"weight": options.weight} if options.table == "report" else {}
    current = _REFRESH_HANDLERS[options.table](feed, updates, options.store, **blending)
    if options.output:
        write_feed(current, options.output)


def _reweight(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish a stored report with another blend weight, which later refreshes keep."""
    report = refresh.reweight_report(spark, options.input, options.weight)
    if options.output:
        write_feed(report, options.output)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish updates to a stored day table, holding back series that would lose days or move a finished quarter."""
    feed = _load_feed_from_options(spark, options)
    updates = _load_feed_from_options(spark, options, "updates")
    write_feed(
        audit.publish_audited(feed, updates, options.store, options.tolerance),
        options.output,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild one quarter of a day table from the input and its updates, leaving the others as published."""
    feed = _load_feed_from_options(spark, options)
    updates = _load_feed_from_options(spark, options, "updates")
    backfill.backfill_quarter(feed, updates, options.output, options.quarter)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict quarter totals, intervals and the risk of a miss with a stored model, or train it first."""
    feed = _load_feed_from_options(spark, options)
    if options.train_before:
        scores = learning.train_quarter_model(feed, options.model, options.train_before)
    else:
        scores = learning.score_with_stored_model(feed, options.model)
    write_feed(scores, options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables; 'list' names them."""
    result = QUERIES[options.name](spark, options.input)
    if options.output:
        write_feed(result, options.output)
    else:
        result.show(_MAX_PREVIEW_ROWS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quartercast",
        description="Daily conversion and quarter forecasts for feeds of business indicators.",
        epilog="A location named *.parquet is Parquet, *.csv is one CSV file, and any other a folder of CSV files.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="Name the ready-made queries and say what each is for."
    )

    def command(
        run: Command, source: str, output: str, *, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("--input", required=True, help=source)
        added.add_argument("--output", required=needs_output, help=output)
        added.add_argument(
            "--app-name",
            default=f"quartercast-{name}",
            help="name of the Spark application",
        )
        added.set_defaults(run=run)
        return added

    to_days = command(_daily, "the period feed", "where to write the day rows")
    to_days.add_argument(
        "--chart-output", help="where to write the cumulative line of every series"
    )
    to_days.add_argument(
        "--ranking",
        help="a table of duration and duration_rank to replace the built-in order",
    )

    to_report = command(_quarterly, "the day-level feed", "where to write the report")
    to_report.add_argument(
        "--full-output", help="where to write the forecasts of every day"
    )

    both = command(_run, "the period feed", "where to write the report")
    both.add_argument(
        "--days",
        required=True,
        help="folder in which the stages hand over the day rows",
    )
    both.add_argument("--stage", choices=stages.STAGES, default="both")
    both.set_defaults(ranking=None)

    validating = command(
        _validate, "the feed", "folder for the accepted and the quarantined rows"
    )
    replaying = command(
        _replay, "the period feed", "where to write the replayed forecasts"
    )
    migrating = command(
        _migrate,
        "the CSV file or folder",
        "folder for the typed rows and the broken lines",
    )
    ingesting = command(
        _ingest,
        "folder of delivered files",
        "folder for the typed records and the quarantined lines",
    )
    ingesting.add_argument(
        "--types",
        help="keep further columns: those named as in 'batch bigint', others as text",
    )
    watching = command(
        _watch,
        "the watched folder of delivered files",
        "folder for the checkpoint and both tables",
    )

    refreshing = command(
        _refresh, "the feed", "where to export the current table", needs_output=False
    )
    refreshing.add_argument("table", choices=_REFRESH_HANDLERS)

    reweighting = command(
        _reweight,
        "the store of the report",
        "where to export the report",
        needs_output=False,
    )
    reweighting.add_argument(
        "--weight",
        type=float,
        required=True,
        help="the new share of the run rate in the blend",
    )

    auditing = command(_audit, "the period feed", "where to write each series' status")
    auditing.add_argument(
        "--tolerance",
        type=float,
        default=audit.QUARTER_TOLERANCE,
        help="share by which a finished quarter may move",
    )

    streaming = command(
        _stream,
        "the watched folder",
        "where to export the current table",
        needs_output=False,
    )
    streaming.add_argument("table", choices=STREAM_JOBS)
    streaming.add_argument(
        "--history",
        help="the day feed so far, which latest_days and nowcasts start from",
    )
    streaming.set_defaults(quarantine=None, types=None)

    rebuilding = command(_backfill, "the period feed", "folder of the day table")
    rebuilding.add_argument(
        "--quarter",
        required=True,
        type=date.fromisoformat,
        help="first day of the quarter",
    )

    predicting = command(
        _predict, "the day-level feed", "where to write the predictions"
    )
    predicting.add_argument("--model", required=True, help="folder of the model")
    predicting.add_argument(
        "--train-before",
        type=date.fromisoformat,
        help="train on the quarters before this date and predict the rest",
    )

    querying = command(
        _query, "folder of the tables", "where to write the result", needs_output=False
    )
    querying.add_argument("name", choices=QUERIES, metavar="name")

    for added in (to_days, both):
        added.add_argument(
            "--dry-run",
            dest="run",
            action="store_const",
            const=_show_dry_run,
            default=added.get_default("run"),
            help="check the feed and count the rows that both jobs would read and write; write nothing",
        )
    for added in (to_report, both, replaying):
        added.add_argument(
            "--weight",
            type=float,
            default=DEFAULT_WEIGHT,
            help="share of the run rate in the blend (%(default)s)",
        )
    for added in (refreshing, rebuilding, auditing):
        added.add_argument(
            "--updates", required=True, help="new, late and corrected rows of the feed"
        )
    for added in (refreshing, streaming):
        added.add_argument(
            "--weight",
            type=float,
            help="share of the run rate in the blend; a store keeps its first",
        )
    for added in (refreshing, streaming, auditing):
        added.add_argument("--store", required=True, help="folder of the stored tables")
    for added in (watching, streaming):
        added.add_argument(
            "--every",
            help="keep running and look for new files at this interval, such as '5 minutes'",
        )
        added.add_argument(
            "--batch-bytes",
            type=int,
            default=BATCH_BYTES,
            help="most input to take into one batch",
        )
    for added in (to_days, to_report, both, replaying, migrating, streaming):
        added.add_argument(
            "--schema",
            help="all columns of the input in order, such as 'TICKER string, LOT int, ...'",
        )
    reading_feeds = (
        to_days,
        to_report,
        both,
        replaying,
        validating,
        refreshing,
        auditing,
        rebuilding,
        predicting,
    )
    for added in reading_feeds:
        added.add_argument(
            "--quarantine",
            help="set CSV lines with broken quoting aside here instead of stopping",
        )
    for added in (*reading_feeds, migrating):
        added.add_argument(
            "--types",
            help="the types of some columns by name, such as 'LOT int, share double'",
        )
    for added in (*reading_feeds, migrating, streaming):
        added.add_argument(
            "--escape",
            help="what precedes a quote within quotes: a quote (the default) or a backslash",
        )
        lines = added.add_mutually_exclusive_group()
        lines.add_argument(
            "--multiline",
            action="store_true",
            default=None,
            help="CSV fields may hold line breaks",
        )
        lines.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            default=None,
            help="they may not",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. A session that is already running is used and left open."""
    options = _parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:<32}{get_query_description(query)}"
                for name, query in QUERIES.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quartercast").setLevel(logging.INFO)
    running = SparkSession.getActiveSession()
    spark = running or session_builder(options.app_name).getOrCreate()
    try:
        _check_path_overlap(spark, options)
        log.info("%s: reading %s", options.command, options.input)
        options.run(spark, options)
        log.info("%s: finished", options.command)
        return 0
    except (
        ValueError,
        OSError,
        PySparkException,
        stages.UnfinishedStageError,
    ) as problem:
        print(f"quartercast {options.command}: {problem}", file=sys.stderr)
        return 1
    finally:
        if not running:
            spark.stop()
