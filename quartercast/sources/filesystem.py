"""Helpers for marker files and listings on any Hadoop file system accessible to the Spark session."""

import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Glob pattern matching the output of a complete or partial Spark write.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, resolved = resolve_path(spark, path)
    return file_system.exists(resolved)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, resolved = resolve_path(spark, path)
    return file_system.getContentSummary(resolved).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, resolved = resolve_path(spark, path)
    file_system.mkdirs(resolved)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, resolved = resolve_path(spark, path)
    if not file_system.exists(resolved):
        return None
    with closing(file_system.open(resolved)) as stream:
        return bytes(stream.readAllBytes()).decode()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    file_system, resolved = resolve_path(spark, pattern)
    matches = file_system.globStatus(resolved)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    file_system, resolved = resolve_path(spark, pattern)
    return [
        match.getPath().getName() for match in file_system.globStatus(resolved) or []
    ]


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique, hidden staging path next to ``path``, and delete anything left there on exit."""
    staging_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    try:
        yield staging_path
    finally:
        file_system, resolved = resolve_path(spark, staging_path)
        file_system.delete(resolved, True)


def publish_file(
    spark: SparkSession, staging_path: str, path: str, *, replace: bool
) -> None:
    """Atomically rename a staged file to ``path``. An existing file is an error unless ``replace`` is set."""
    file_system, target = resolve_path(spark, path)
    if file_system.isDirectory(target) or (not replace and file_system.exists(target)):
        raise FileExistsError(f"{path} exists and cannot be replaced")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileUtil.rename(
        file_system, resolve_path(spark, staging_path)[1], target, options
    )


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small text file atomically."""
    with draft_beside(spark, path) as staging_path:
        file_system, resolved = resolve_path(spark, staging_path)
        with closing(file_system.create(resolved)) as stream:
            stream.write(text.encode())
        publish_file(spark, staging_path, path, replace=replace)


def contains_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder containing anything other than marker and hidden files."""
    file_system, resolved = resolve_path(spark, path)
    return (
        file_system.isFile(resolved)
        or find_last_match(spark, f"{path}/[!_.]*") is not None
    )


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites all of ``folder``, provided it has no data or holds previous Spark output."""
    spark = df.sparkSession
    if contains_data(spark, folder) and not find_last_match(
        spark, f"{folder}/{_SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(
            f"{folder} is not earlier output and will not be replaced"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def check_paths_disjoint(spark: SparkSession, *paths: str | None) -> None:
    """Reject identical or nested paths, since overwriting a parent would delete its children."""
    folders = sorted(
        resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in paths
        if path
    )
    for parent, child in zip(folders, folders[1:]):
        if child.startswith(parent):
            raise ValueError(
                f"inputs and outputs must not overlap: {parent} holds {child}"
            )
