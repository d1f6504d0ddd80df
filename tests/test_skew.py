"""Skew-aware windows match plain windows without sending an entire hot group to a single task."""

import random

import pytest
from pyspark.sql import functions as F

from quartercast.operators import skew
from quartercast.schemas import DOUBLE, INT, STRING, build_schema
from tests.support import assert_same_rows, make_df, settings


@pytest.fixture
def wanted(spark):
    return skew.WindowColumns(
        ["key"],
        ["step", "amount"],
        running={"position": F.lit(1), "so_far": F.col("amount")},
        overall={"size": F.count("*"), "largest": F.max("amount")},
        previous={"before": F.col("amount")},
        following={"after": F.col("step")},
    )


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame with two hot keys (one null), many small groups, and frequent ties and nulls."""
    choice = random.Random(3).choice
    keys = ["hot"] * 400 + [None] * 200 + [f"cold {i % 100}" for i in range(300)]
    records = [
        {
            "key": key,
            "step": choice([None, 1, 1, 1, 2]),
            "amount": choice([None, 0.5, -2.0]),
        }
        for key in keys
    ]
    return make_df(spark, records, build_schema(key=STRING, step=INT, amount=DOUBLE))


def test_only_large_groups_are_hot(rows, small_hot_limit):
    regular_df, hot_df = skew.split_hot_groups(rows, ["key"])
    assert_same_rows(hot_df.groupBy("key").count(), [("hot", 400), (None, 200)])
    assert regular_df.count() == 300


def test_small_table_has_no_hot_groups(rows):
    assert skew.split_hot_groups(rows, ["key"]) == (rows, None)


def test_default_threshold_only_flags_groups_larger_than_average_task(spark):
    row_id = F.col("id")
    key = F.when(row_id < 1_000_000, -1).when(row_id < 1_200_000, -2).otherwise(row_id)
    _, hot_df = skew.split_hot_groups(
        spark.range(3_000_000).select(key.alias("key")), ["key"]
    )
    assert_same_rows(hot_df.groupBy("key").count(), [(-1, 1_000_000)])


@pytest.mark.parametrize("listed_groups", [10, 1])
def test_skew_aware_window_matches_plain_window(
    rows, wanted, small_hot_limit, monkeypatch, listed_groups
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed_groups)
    assert_same_rows(
        skew.with_window_columns(rows, wanted), skew.plain_window(rows, wanted)
    )


def test_sliced_window_distributes_identical_rows_across_partitions(spark, wanted):
    df = spark.range(8000).select(
        F.lit("hot").alias("key"), F.lit(1).alias("step"), F.lit(1.0).alias("amount")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = skew.sliced_window(df, wanted).select(
            "position", F.spark_partition_id().alias("task")
        )
        result = numbered_df.toPandas()
    assert sorted(result.position) == list(range(1, 8001))
    assert result.task.value_counts().max() <= 4000


def test_hot_group_aggregates_do_not_require_ordering(rows, small_hot_limit):
    count_spec = skew.WindowColumns(["key"], overall={"size": F.count("*")})
    assert_same_rows(
        skew.with_window_columns(rows, count_spec), skew.plain_window(rows, count_spec)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("listed_groups", [10, 1])
def test_skew_aware_join_matches_plain_join(
    rows, small_hot_limit, monkeypatch, how, listed_groups
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed_groups)
    lookup_df = rows.where("key != 'cold 1'").groupBy("key").count()
    assert_same_rows(
        skew.skew_aware_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_skew_aware_join_does_not_shuffle_hot_key_into_one_partition(spark):
    df = spark.range(0, 9000, 1, 9).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    cluster_like_conf = {
        skew.HOT_GROUP_SETTING: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_like_conf):
        joined_df = skew.skew_aware_join(df, df.groupBy("key").count(), ["key"])
        partition_ids = (
            joined_df.select(F.spark_partition_id().alias("task")).toPandas().task
        )
    assert len(partition_ids) == 9000 and partition_ids.value_counts().max() <= 1000
