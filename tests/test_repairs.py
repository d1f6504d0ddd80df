"""Tests for detecting and repairing sender-specific data issues that distort job results."""

from calendar import MONDAY, SUNDAY
from datetime import date, timedelta

import pytest

from quartercast.operators import repairs
from quartercast.operators.expansion import expand_to_days
from quartercast.schemas import FEED_SCHEMA
from tests.support import FIRST_QUARTER, assert_same_rows, make_df, make_period_row

DATED_BY_LAST_DAY = [
    row | {"periodend": row["periodend"] - timedelta(1)} for row in FIRST_QUARTER
]


def test_label_variants_map_to_most_frequent_spelling(spark):
    variant_rows = [
        make_period_row("Month", "2024-05-01", ticker="a"),
        make_period_row("Month", "2024-06-01", indexname="I "),
    ]
    unrelated_rows = [
        make_period_row("Month", "2024-05-01", ticker="B"),
        make_period_row("Month", "2024-05-01", ticker=None),
    ]
    variants_df = repairs.label_variants(
        make_df(spark, FIRST_QUARTER + variant_rows + unrelated_rows)
    )
    assert_same_rows(variants_df, [("a", "I", 1, "A", "I"), ("A", "I ", 1, "A", "I")])


def test_infers_period_end_convention_from_months_and_quarters_with_weeks_as_tiebreaker(
    spark,
):
    rows = [
        *FIRST_QUARTER,
        *(row | {"ticker": "B"} for row in DATED_BY_LAST_DAY * 2),
        make_period_row("Week", "2024-01-07"),
    ]
    rows += [
        make_period_row("Week", f"2024-01-0{day}", ticker=ticker)
        for ticker, day in {"Mon": 1, "Wed": 3, "Sun": 7}.items()
    ]
    conventions_df = repairs.infer_period_end_conventions(make_df(spark, rows))
    expected = [
        ("A", 5, 0, 0, 1, "day_after"),
        ("B", 0, 5, 0, 0, "last_day"),
        ("Wed", 0, 0, 0, 0, "unknown"),
    ]
    expected += [("Mon", 0, 0, 1, 0, "day_after"), ("Sun", 0, 0, 0, 1, "last_day")]
    assert_same_rows(conventions_df.drop("indexname"), expected)


@pytest.mark.parametrize(
    "week_starts_on, first_day",
    [(MONDAY, date(2024, 4, 1)), (SUNDAY, date(2024, 3, 31))],
)
def test_sunday_dated_weekly_series_is_shifted_unless_week_starts_on_sunday(
    spark, week_starts_on, first_day
):
    feed_df = make_df(
        spark,
        [
            make_period_row("Week", "2024-03-31"),
            make_period_row("Week", "2024-04-07", 14.0),
        ],
    )
    aligned_df = repairs.expand_to_aligned_days(feed_df, week_starts_on).select(
        "periodend", "value"
    )
    assert_same_rows(
        aligned_df, [(first_day + timedelta(offset), 2.0) for offset in range(7)]
    )


def test_both_period_end_conventions_produce_same_aligned_days(spark):
    for rows in (FIRST_QUARTER, DATED_BY_LAST_DAY):
        assert_same_rows(
            repairs.expand_to_aligned_days(make_df(spark, rows)),
            expand_to_days(make_df(spark, FIRST_QUARTER)),
        )


def test_cumulative_value_continues_across_resets_and_nulls(spark):
    reported_values = [
        (5.0, 5.0),
        (2.0, 7.0),
        (1.0, 1.0),
        (3.0, 4.0),
        (0.0, None),
        (6.0, 6.0),
    ]
    rows = [
        make_period_row("Month", date(2024, month, 1), *values)
        for month, values in enumerate(reported_values, 1)
    ]
    repaired = (
        repairs.undo_cumulative_resets(make_df(spark, rows))
        .orderBy("periodend")
        .collect()
    )
    assert [row.cumulativevalue for row in repaired] == [5, 7, 8, 11, None, 17]


@pytest.mark.parametrize(
    "january, february, totals, is_doubtful",
    [
        (None, (10.0, 20.0), [110, 120, 140], True),
        ((None, 10.0), (10.0, 20.0), [110, 120, 130, 140], True),
        ((10.0, None), (10.0, 20.0), [110, 120, None, 140], True),
        ((10.0, 10.0), (10.0, 20.0), [110, 120, 130, 140], False),
        ((-100.0, 20.0), (10.0, 30.0), [110, 120, 20, 30], False),
        (None, (-10.0, 20.0), [110, 120, 20], True),
    ],
    ids=[
        "missing period",
        "null value",
        "null total",
        "plain restart",
        "explained fall",
        "falling series",
    ],
)
def test_cumulative_resets_at_year_boundary(
    spark, january, february, totals, is_doubtful
):
    reported_values = {
        "2023-12-01": (10.0, 110.0),
        "2024-01-01": (10.0, 120.0),
        "2024-02-01": january,
        "2024-03-01": february,
    }
    rows = [
        make_period_row("Month", end, *values, remark="kept")
        for end, values in reported_values.items()
        if values
    ]
    repaired = (
        repairs.undo_cumulative_resets(make_df(spark, rows))
        .orderBy("periodend")
        .collect()
    )
    assert [row.cumulativevalue for row in repaired] == totals
    assert list(repaired[-1].asDict())[:10] == FEED_SCHEMA.names
    assert (repaired[-1].remark, repaired[-1].is_doubtful) == ("kept", is_doubtful)
