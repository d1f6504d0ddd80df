"""Helpers for applying Python functions to a DataFrame's texts in size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.arrays import batch_slices

# Intermediate arrays are several times larger than the input text; this batch size keeps them in the CPU cache.
BATCH_BYTES = 1 << 19

_PACKAGE = __name__.partition(".")[0]
_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, as ``--py-files`` would."""
    if spark.sparkContext in _shipped_to:
        return
    path = os.path.join(SparkFiles.getRootDirectory(), f"{_PACKAGE}-tasks.zip")
    with ZipFile(path, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def _iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    yield from batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
    # Workers are reused, and Arrow's memory pool would otherwise retain freed memory that the next job needs.
    pa.default_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches with about ``max_bytes`` in ``column``. Individual values are never split."""
    for batch in batches:
        for chunk in _iter_text_slices(batch[column], max_bytes):
            yield batch[chunk]


def map_documents(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to each batch of ``docs``. It must return a dict of arrays keyed by output column name."""
    ship_library(docs.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", max_bytes):
            yield pa.record_batch(function(batch))

    return docs.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per input text.

    The UDF is marked as non-deterministic only to stop Spark from evaluating it again for a filter on its result.
    """
    ship_library(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _iter_text_slices(texts, max_bytes):
                yield function(texts[chunk])

    return F.arrow_udf(run, result_type).asNondeterministic()
