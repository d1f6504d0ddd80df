"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quartercast.sources.filesystem import safe_overwrite_writer, resolve_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = (
        f"{_get_shared_folder(spark).rstrip('/')}/quartercast-{purpose}-{uuid4().hex}"
    )
    file_system, folder = resolve_path(spark, path)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the block exits, for use in long-running applications."""
    path = create_scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        file_system, folder = resolve_path(spark, path)
        file_system.delete(folder, True)
        file_system.cancelDeleteOnExit(folder)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return a DataFrame that reads the written files."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space so that later steps avoid recomputation, even after executor loss."""
    return save_table(rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several writes and unpersist on exit; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
