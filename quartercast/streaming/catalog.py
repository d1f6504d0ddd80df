"""Registry of streaming jobs, keyed by the name of the stored table each one maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quartercast.jobs.refresh import DERIVED_DAYS
from quartercast.schemas import FEED_SCHEMA, UPDATES_SCHEMA
from quartercast.sources.store import Table
from quartercast.streaming import feeds, forecasts, monitors


@dataclass(frozen=True)
class StreamJob:
    """A job that maintains ``table`` from an input stream with the schema ``reads``."""

    table: Table
    reads: StructType
    build: Callable[..., DataStreamWriter]
    needs_history: bool = False
    blends: bool = False

    def writer(
        self,
        stream: DataFrame,
        location: str,
        history: DataFrame | None = None,
        weight: float | None = None,
    ) -> DataStreamWriter:
        """Build the writer. ``history`` is the day feed that bootstraps some jobs; ``weight`` is the blend weight."""
        if weight is not None and not self.blends:
            raise ValueError(f"{self.table.name} holds no blend and takes no weight")
        if not self.needs_history:
            return self.build(stream, location)
        if history is None:
            raise ValueError(
                f"{self.table.name} needs the day feed so far as its history"
            )
        return (
            self.build(stream, history, location, weight)
            if self.blends
            else self.build(stream, history, location)
        )


STREAM_JOBS = {
    job.table.name: job
    for job in (
        StreamJob(
            feeds.LATEST_DAYS, FEED_SCHEMA, feeds.day_upsert_stream, needs_history=True
        ),
        StreamJob(DERIVED_DAYS, FEED_SCHEMA, feeds.expansion_stream),
        StreamJob(
            forecasts.RUNNING_TOTALS, FEED_SCHEMA, forecasts.quarter_to_date_stream
        ),
        StreamJob(
            forecasts.NOWCASTS,
            FEED_SCHEMA,
            forecasts.nowcast_stream,
            needs_history=True,
            blends=True,
        ),
        StreamJob(forecasts.ESTIMATES, UPDATES_SCHEMA, forecasts.mid_quarter_stream),
        StreamJob(monitors.ARRIVALS, UPDATES_SCHEMA, monitors.arrival_stream),
        StreamJob(monitors.SILENCE_PERIODS, UPDATES_SCHEMA, monitors.silence_stream),
    )
}
