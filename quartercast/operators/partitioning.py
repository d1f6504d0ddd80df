"""Partition data by series so that all downstream per-series operations share one shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.schemas import SERIES_KEYS
from quartercast.session import get_shuffle_partitions

# Limit on the average rows per task for a shuffle of known size. Each sort in a task buffers all of its rows.
TASK_ROWS_SETTING = "spark.quartercast.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Enough bits to encode every date from 1970 to 9999.
_DAY_BITS = 22


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the limit on average rows per task used by ``repartition_by_keys``."""
    limit = int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)
    if limit < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be positive, got {limit}")
    return limit


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count needed for ``row_count`` rows, as a multiple of the session's shuffle partitions.

    A count below the session's would make a later join reshuffle, and it must be divisible by a store's bucket count.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    return shuffle_partitions * max(
        1, math.ceil(row_count / (shuffle_partitions * get_max_rows_per_task(spark)))
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to bound task size.

    Adaptive query execution (AQE) coalesces partitions by compressed size, down to one per core. Feed rows compress
    so well that this leaves millions in a task, so coalescing is only allowed when there are few rows per core.
    """
    spark = df.sparkSession
    if row_count <= get_max_rows_per_task(spark) * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(compute_partition_count(spark, row_count), *keys)


def repartition_by_series(
    df: DataFrame, *, row_count: int = 0, fans_out: bool = False
) -> DataFrame:
    """Repartition by series, bounding task size if an estimated ``row_count`` is given.

    AQE coalesces small partitions. Pass ``fans_out`` to prevent that when the rows will be exploded into days.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *SERIES_KEYS)
        if fans_out
        else repartition_by_keys(df, SERIES_KEYS, row_count)
    )


def join_by_series(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join a lookup table with one row per series to ``df``, which is partitioned by series.

    The lookup table grows with the feed, but compresses so well that Spark would broadcast it without the hint.
    """
    return df.join(lookup_df.hint("merge"), list(SERIES_KEYS), how)


def presort_by_key_and_date(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sort each partition by key hash and date to speed up downstream window functions.

    Spark radix-sorts a single integer several times faster than it compares string keys, and the window's own sort
    then only merges sorted runs. Results do not depend on this order, so hash collisions are harmless.
    """
    hash_prefix = F.shiftleft(F.xxhash64(*keys), _DAY_BITS)
    return df.sortWithinPartitions(hash_prefix.bitwiseXOR(F.unix_date("periodend")))


def expand_lookup_to_series(
    lookup_df: DataFrame, join_key: str, df: DataFrame
) -> DataFrame:
    """Expand a lookup table with one row per ``join_key`` (ticker or index name) to one row per series in ``df``.

    The result can be joined to data partitioned by series without reshuffling that data. The join here is salted
    to avoid skew, since one company or index name may account for a large share of all series.
    """
    salt = F.pmod(
        F.xxhash64(*SERIES_KEYS), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_series = df.select(*SERIES_KEYS).distinct().withColumn("_salt", salt)
    salted_lookup = (
        salted_series.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_series.join(salted_lookup, [join_key, "_salt"]).drop("_salt")
