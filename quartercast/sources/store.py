"""Merge-on-read Parquet tables with upserts by key, for use when no table format with MERGE is available.

A table is a base folder followed by change folders, and the latest row for each key takes precedence. Each folder
is partitioned by calendar quarter or by a hash of the series. Lookups scan only the partitions of the requested
keys, and reads join the changes only to the affected partitions.

Writes are append-only: each adds a folder. A commit is a small manifest listing the folders of all tables at the
location, so a job's tables are updated atomically and a failure at any point leaves the last commit readable.
Nothing is deleted: folders that the last commit doesn't reference are left to the owner's retention policy.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartercast.schemas import BOOLEAN, INT, SERIES_KEYS, build_schema
from quartercast.session import get_shuffle_partitions
from quartercast.sources.filesystem import (
    find_last_match,
    list_names,
    read_text,
    get_size_bytes,
    write_text,
)

# Rows passed to ``upsert`` with this column set to true delete the stored row with the same key.
TOMBSTONE_COLUMN = "is_removed"
PARTITION_COLUMN = "part"

MAX_CHANGE_FOLDERS = 8
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by the quarter of the key column ``dated_by``, or else by a hash of ``hashed_by``."""

    name: str
    schema: StructType
    key: Sequence[str]
    dated_by: str | None = None
    hashed_by: Sequence[str] = SERIES_KEYS


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of ``keys``."""
    renamed_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    return df.join(
        renamed_keys,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns],
        how,
    )


def _bucket_count(spark: SparkSession) -> int:
    """Return a divisor of the shuffle partition count, so each task writes one file after a shuffle by series."""
    num_partitions = get_shuffle_partitions(spark)
    return max(
        count for count in range(1, MAX_BUCKETS + 1) if num_partitions % count == 0
    )


class Store:
    """The last committed snapshot of the tables at one location, plus this writer's uncommitted changes.

    Concurrent writers are not supported. ``settings`` are committed with the tables and record the parameters
    used to compute them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        latest_commit = find_last_match(spark, f"{location}/commits/*.json")
        state = (
            json.loads(read_text(spark, latest_commit))
            if latest_commit
            else {"buckets": _bucket_count(spark)}
        )
        if "buckets" not in state:
            raise ValueError(
                f"the tables at {location} are not partitioned; start a new store from the feed"
            )
        self.commits: int = state.get("commits", 0)
        self.last_batch: int = state.get("last_batch", -1)
        self.settings: dict = state.get("settings", {})
        self._buckets: int = state["buckets"]
        self._folders: dict[str, list[str]] = state.get("folders", {})

    def require(self, **settings) -> None:
        """Record ``settings``, raising if any conflict with those used to compute the stored tables."""
        for name, value in settings.items():
            if self.settings.setdefault(name, value) != value:
                raise ValueError(
                    f"the tables at {self.location} have the {name} {self.settings[name]}, not {value}"
                )

    def has(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self._folders

    def read(self, table: Table) -> DataFrame:
        """Return all current rows of a table."""
        return self._current_rows(table, lambda df: df)

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys``.

        ``keys`` must consist of key columns, including those used for partitioning. The collected partition list
        is bounded by the number of quarters or by ``MAX_BUCKETS``. Spark broadcasts the keys if their measured
        size is small enough, and shuffles otherwise.
        """
        if not self.has(table):
            return self.read(table)
        partition_filter = F.col(PARTITION_COLUMN).isin(
            [
                part
                for (part,) in keys.select(self._partition(table)).distinct().collect()
            ]
        )
        unique_keys = keys.distinct()
        return self._current_rows(
            table,
            lambda df: _null_safe_join(
                df.filter(partition_filter), unique_keys, "left_semi"
            ),
        )

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows."""
        if len(self._folders.get(table.name, [])) > MAX_CHANGE_FOLDERS:
            self._fold_changes(table)
        folder = self._write(table, df)
        self._folders.setdefault(table.name, []).append(folder)
        return self._scan(table, folder).drop(TOMBSTONE_COLUMN, PARTITION_COLUMN)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._folders[table.name] = [self._write(table, df)]

    def compact(self, table: Table) -> None:
        """Rewrite a table as a single folder so that reads need no join."""
        self.replace(table, self._gathered(table, self.read(table)))

    def commit(self, batch: int | None = None) -> None:
        """Commit all changes atomically, recording the ID of the micro-batch they complete, if given."""
        last_batch = self.last_batch if batch is None else batch
        state = {
            "commits": self.commits + 1,
            "last_batch": last_batch,
            "settings": self.settings,
        }
        state |= {"buckets": self._buckets, "folders": self._folders}
        write_text(
            self.spark,
            f"{self.location}/commits/{self.commits:012d}.json",
            json.dumps(state),
        )
        self.commits, self.last_batch = self.commits + 1, last_batch

    def _partition(self, table: Table) -> Column:
        if table.dated_by:
            return F.coalesce(
                F.year(table.dated_by) * 10 + F.quarter(table.dated_by), F.lit(0)
            )
        return F.pmod(F.hash(*table.hashed_by), F.lit(self._buckets))

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files while splitting large partitions across tasks."""
        return df.withColumn(PARTITION_COLUMN, self._partition(table)).hint(
            "rebalance", PARTITION_COLUMN
        )

    def _fold_changes(self, table: Table) -> None:
        """Compact the change folders into one. The base is rewritten only once the changes reach its size."""
        base, *changes = self._folders[table.name]
        base_size, *change_sizes = (
            get_size_bytes(self.spark, f"{self.location}/{folder}")
            for folder in (base, *changes)
        )
        if sum(change_sizes) >= base_size:
            self.compact(table)
        else:
            latest_changes = self._newest(
                table, [self._scan(table, folder) for folder in changes]
            )
            self._folders[table.name] = [
                base,
                self._write(table, self._gathered(table, latest_changes)),
            ]

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/{self.commits:012d}-{uuid4().hex}"
        tombstone = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False).alias(TOMBSTONE_COLUMN)
        )
        typed = df.select(
            *(F.col(field.name).cast(field.dataType) for field in table.schema),
            tombstone,
        )
        partitioned = typed.withColumn(PARTITION_COLUMN, self._partition(table))
        partitioned.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.location}/{folder}"
        )
        return folder

    def _scan(self, table: Table, folder: str) -> DataFrame:
        storage_schema = build_schema(
            *table.schema, **{TOMBSTONE_COLUMN: BOOLEAN, PARTITION_COLUMN: INT}
        )
        return self.spark.read.schema(storage_schema).parquet(
            f"{self.location}/{folder}"
        )

    def _current_rows(
        self, table: Table, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not self.has(table):
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        base, *changes = self._folders[table.name]
        df = apply_filter(self._scan(table, base))
        partitions = {
            name
            for folder in changes
            for name in list_names(self.spark, f"{self.location}/{folder}/*=*")
        }
        if partitions:
            latest_changes = self._newest(
                table, [apply_filter(self._scan(table, folder)) for folder in changes]
            )
            partition_filter = F.col(PARTITION_COLUMN).isin(
                sorted(int(name.partition("=")[2]) for name in partitions)
            )
            unchanged = _null_safe_join(
                df.filter(partition_filter),
                latest_changes.select(*table.key),
                "left_anti",
            )
            df = (
                df.filter(~partition_filter)
                .unionByName(unchanged)
                .unionByName(latest_changes)
            )
        return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, PARTITION_COLUMN
        )

    @staticmethod
    def _newest(table: Table, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        changes_with_age = (
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(changes)
        )
        payload = F.struct(
            *(name for name in changes[0].columns if name not in table.key)
        )
        grouped = reduce(DataFrame.unionByName, changes_with_age).groupBy(*table.key)
        return grouped.agg(F.min_by(payload, "_age").alias("_row")).select(
            *table.key, "_row.*"
        )
