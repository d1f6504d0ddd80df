"""Intermediate tables for multi-step jobs, and skew-resistant joins between them."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.sources.scratch import passing_folder, save_table

# A hot key holds more than 1 / MAX_HOT_KEYS of all rows, so there are fewer than MAX_HOT_KEYS of them.
MAX_HOT_KEYS = 20_000
MIN_HOT_ROWS = 200

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """Writes each step's output to shared storage, so later steps can read it even after executor loss."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/{index}" for index in count())

    def save(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` and return a DataFrame backed by the written table."""
        return save_table(df, next(self._paths))

    def groups(
        self,
        df: DataFrame,
        key: str,
        having: Column | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Materialize ``n_rows`` and the ``aggregates`` per ``key``, keeping the groups that satisfy ``having``."""
        agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
        groups_df = df.groupBy(key).agg(F.count("*").alias("n_rows"), *agg_columns)
        return self.save(groups_df if having is None else groups_df.filter(having))

    def with_groups(
        self,
        df: DataFrame,
        key: str,
        having: Column | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Inner join ``df`` to its ``groups`` aggregates, as a skew-resistant alternative to a window over ``key``."""
        return skew_join_groups(df, self.groups(df, key, having, **aggregates), key)


def skew_join_groups(df: DataFrame, groups_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to a ``Workspace.groups`` table, broadcasting hot keys to avoid shuffling their rows."""
    total_rows, max_group_size = (
        groups_df.agg(F.sum("n_rows"), F.max("n_rows")).fillna(0).first()
    )
    hot_threshold = max(total_rows // MAX_HOT_KEYS, MIN_HOT_ROWS)
    if max_group_size <= hot_threshold:
        return df.join(groups_df, key)
    hot_groups_df = groups_df.filter(F.col("n_rows") > hot_threshold)
    non_skewed_df = df.join(
        F.broadcast(hot_groups_df.select(key)), key, "left_anti"
    ).join(groups_df, key)
    return non_skewed_df.unionByName(df.join(F.broadcast(hot_groups_df), key))


@contextmanager
def _use_low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each write and send small Arrow batches to Python.

    Disks then only need space for the largest step, and executors need little memory overhead.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted on exit. ``_LOW_FOOTPRINT_CONF`` applies while it is open."""
    with _use_low_footprint_conf(spark), passing_folder(spark, purpose) as directory:
        yield Workspace(directory)
