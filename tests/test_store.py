"""Tests for keyed Parquet tables."""

import re

import pytest
from pyspark.sql import functions as F

from quartercast.schemas import BOOLEAN, DATE, INT, STRING, build_schema
from quartercast.sources import store as storage
from quartercast.sources.store import TOMBSTONE_COLUMN, Store, Table
from tests.support import assert_same_rows, make_df, get_physical_plan

STOCK = Table(
    "stock", build_schema(item=STRING, amount=INT), ["item"], hashed_by=["item"]
)


def make_changes_df(spark, amounts: dict):
    """Build change records that upsert each item's amount; None produces a tombstone."""
    rows = [
        {"item": item, "amount": amount, TOMBSTONE_COLUMN: amount is None}
        for item, amount in amounts.items()
    ]
    return make_df(
        spark, rows, build_schema(*STOCK.schema, **{TOMBSTONE_COLUMN: BOOLEAN})
    )


def test_latest_change_per_key_survives_merging_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_CHANGE_FOLDERS", 2)
    store, expected = Store(spark, str(tmp_path)), {}
    for amounts in [
        {"a": 1, "b": 1, None: 1},
        {"a": None, "c": 2},
        {None: 3, "c": None},
        {"a": 4},
        {"b": None},
    ]:
        store.upsert(STOCK, make_changes_df(spark, amounts))
        expected = {
            item: amount
            for item, amount in (expected | amounts).items()
            if amount is not None
        }
        assert_same_rows(store.read(STOCK), expected.items())
    store.compact(STOCK)
    store.commit()
    assert_same_rows(Store(spark, str(tmp_path)).read(STOCK), [("a", 4), (None, 3)])


def test_small_changes_are_merged_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_CHANGE_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    stock = {f"item {i}": i for i in range(10_000)}
    base_files = store.upsert(STOCK, make_changes_df(spark, stock)).inputFiles()
    for amounts in [{"item 0": None}, {"item 1": -1}, {"item 1": -2}, {"new": 3}]:
        store.upsert(STOCK, make_changes_df(spark, amounts))
    del stock["item 0"]
    assert_same_rows(store.read(STOCK), (stock | {"item 1": -2, "new": 3}).items())
    assert set(base_files) < set(store.read(STOCK).inputFiles())


@pytest.mark.parametrize("items", [["b", "b", "unknown"], ["b", None]])
def test_lookup_returns_each_matching_row_once(spark, tmp_path, items):
    store = Store(spark, str(tmp_path))
    stock = {"a": 1, "b": 2, None: 3}
    store.upsert(STOCK, make_changes_df(spark, stock))
    keys_df = make_df(
        spark, [{"item": item} for item in items], build_schema(item=STRING)
    )
    assert_same_rows(
        store.lookup(STOCK, keys_df),
        [(item, stock[item]) for item in stock if item in items],
    )


def test_changes_are_invisible_until_committed(spark, tmp_path):
    Store(spark, str(tmp_path)).upsert(STOCK, make_changes_df(spark, {"a": 1}))
    reader = Store(spark, str(tmp_path))
    assert not reader.has(STOCK) and reader.read(STOCK).isEmpty()


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_lookup_with_many_keys_prunes_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stock_df = spark.range(20_000).selectExpr("string(id) as item", "int(id) as amount")
    store.upsert(STOCK, stock_df)
    expected_df = stock_df.filter(F.pmod(F.hash("item"), F.lit(8)) == 3)
    for pruned_file in tmp_path.glob("stock/*/part=[!3]/*.parquet"):
        pruned_file.write_text("made unreadable for the test")
    assert expected_df.count() > 2000
    assert_same_rows(store.lookup(STOCK, expected_df.select("item")), expected_df)


def test_unchanged_partitions_bypass_anti_join(spark, tmp_path):
    sales = Table("sales", build_schema(day=DATE, amount=INT), ["day"], dated_by="day")
    store = Store(spark, str(tmp_path))
    dates_df = spark.range(366).selectExpr("date'2024-01-01' + int(id) as day")
    store.upsert(sales, dates_df.withColumn("amount", F.lit(1)))
    store.upsert(
        sales, dates_df.filter("month(day) = 12").withColumn("amount", F.lit(2))
    )
    assert_same_rows(store.read(sales).groupBy("amount").count(), [(1, 335), (2, 31)])
    bypass_plan, join_plan = get_physical_plan(store.read(sales)).split("LeftAnti")
    assert (
        re.search(r"PartitionFilters: [^]]*NOT \(part#\d+ = 20244\)", bypass_plan)
        and "Exchange" not in bypass_plan
    )
    assert re.search(r"PartitionFilters: [^]]*, \(part#\d+ = 20244\)", join_plan)


def test_require_rejects_mismatch_with_stored_settings(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.require(weight=0.25)
    store.commit()
    with pytest.raises(ValueError, match="weight 0.25, not 0.7"):
        Store(spark, str(tmp_path)).require(weight=0.7)
