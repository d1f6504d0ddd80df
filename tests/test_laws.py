"""Tests for invariants that hold for any feed, run against the messy tables."""

import pytest
from pyspark.sql import functions as F

from quartercast.operators.day_series import fill_day_gaps, roll_up_to_periods
from quartercast.operators.expansion import (
    expand_to_days,
    get_period_spans,
    spread_evenly,
)
from quartercast.operators.quality import find_day_gaps
from quartercast.operators.versions import VERSION_COLUMNS, get_latest_versions
from quartercast.schemas import PERIOD_KEYS, SERIES_KEYS
from quartercast.sources.tables import read_table
from tests.support import assert_same_rows, settings


@pytest.fixture
def periods(spark, messy_tables):
    return read_table(spark, messy_tables, "period_feed")


@pytest.fixture
def day_feed(spark, messy_tables):
    return read_table(spark, messy_tables, "day_feed")


def test_daily_values_sum_to_latest_period_value(periods):
    daily_df = spread_evenly(get_period_spans(periods), "duration", "span_end")
    totals_df = daily_df.groupBy(
        *SERIES_KEYS, "duration", F.date_add("span_end", 1).alias("periodend")
    ).agg(F.sum("value"))
    reported_df = get_latest_versions(periods, PERIOD_KEYS, VERSION_COLUMNS).join(
        totals_df, list(PERIOD_KEYS), "left_semi"
    )
    assert not totals_df.isEmpty()
    assert_same_rows(totals_df, reported_df.select(*PERIOD_KEYS, "value"))


def test_expanded_series_has_no_missing_or_duplicate_dates(periods):
    span_days = F.datediff(F.max("periodend"), F.min("periodend")) + 1
    counts_df = (
        expand_to_days(periods)
        .groupBy(*SERIES_KEYS)
        .agg(span_days, F.count("*"), F.count_distinct("periodend"))
    )
    assert {len(set(row[2:])) for row in counts_df.collect()} == {1}


def test_exact_duplicates_do_not_change_daily_rows(periods):
    assert_same_rows(expand_to_days(periods.union(periods)), expand_to_days(periods))


def test_rollup_final_cumulative_value_matches_across_cadences(day_feed):
    final_cumulative = F.max_by("cumulativevalue", "periodend").alias("closing")
    totals_df = (
        roll_up_to_periods(day_feed)
        .groupBy(*SERIES_KEYS, "duration")
        .agg(final_cumulative)
    )
    assert {
        row[-1] for row in totals_df.groupBy(*SERIES_KEYS, "closing").count().collect()
    } == {4}
