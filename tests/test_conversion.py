"""Tests for period-to-daily conversion using small, hand-computed examples."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quartercast.operators.cadence import get_finest_cadence
from quartercast.operators.expansion import (
    get_changed_days,
    expand_to_days,
    get_period_spans,
    compute_planned_row_counts,
)
from quartercast.operators.versions import VERSION_COLUMNS, merge_versions
from quartercast.schemas import PERIOD_KEYS
from tests.support import FIRST_QUARTER, assert_same_rows, make_df, make_period_row


def convert_to_daily_values(spark, rows: list[dict]) -> dict[date, tuple]:
    daily_rows = expand_to_days(make_df(spark, rows)).collect()
    assert len(daily_rows) == len({row.periodend for row in daily_rows})
    return {row.periodend: (row.value, row.cumulativevalue) for row in daily_rows}


def test_monthly_values_are_spread_evenly_and_preserve_totals(spark):
    daily_values = convert_to_daily_values(spark, FIRST_QUARTER)
    assert (min(daily_values), max(daily_values), len(daily_values)) == (
        date(2024, 1, 1),
        date(2024, 3, 31),
        91,
    )
    assert daily_values[date(2024, 1, 1)] == (1, 101)
    assert daily_values[date(2024, 2, 29)] == (2, 189)
    assert daily_values[date(2024, 3, 31)] == (1, 220)
    assert sum(value for value, _ in daily_values.values()) == 120


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty feed"),
        pytest.param(FIRST_QUARTER[:1], id="single period"),
        pytest.param(
            [*FIRST_QUARTER, make_period_row("Week", "2024-01-08")], id="one stray week"
        ),
        pytest.param(
            [*FIRST_QUARTER, make_period_row("Week", None)], id="one undated week"
        ),
        pytest.param([row | {"ticker": None} for row in FIRST_QUARTER], id="no ticker"),
        pytest.param(
            [
                make_period_row(duration, end)
                for duration in (None, "Fortnight")
                for end in ("2024-01-01", "2024-01-15")
            ],
            id="null duration beats an unranked one",
        ),
    ],
)
def test_degenerate_feeds_produce_no_daily_rows(spark, rows):
    assert convert_to_daily_values(spark, rows) == {}


def test_finest_cadence_follows_duration_ranking(spark):
    candidates_by_expected = {
        "Year": ["Mid-month", "Year", "Custom Quarter"],
        "Custom Quarter": ["Day", "Custom Quarter", None],
        "Biennial": ["Fortnight", "Biennial", "week"],
        "Month": ["Week ", "Month", "Quarter"],
    }
    rows = [
        make_period_row(name, None, ticker=expected)
        for expected, names in candidates_by_expected.items()
        for name in names
    ]
    cadence_df = get_finest_cadence(make_df(spark, rows)).select(
        "ticker", "duration", "duration_rank"
    )
    expected_ranks = {"Year": 3, "Custom Quarter": 5, "Biennial": 999, "Month": 1}
    assert_same_rows(
        cadence_df, [(name, name, rank) for name, rank in expected_ranks.items()]
    )


def test_periods_are_deduplicated_to_latest_release(spark):
    restated_row = make_period_row(
        "Month", "2024-03-01", 29.0, 160.0, releaseddate=datetime(2024, 3, 9)
    )
    daily_values = convert_to_daily_values(
        spark, [*FIRST_QUARTER, *FIRST_QUARTER, restated_row]
    )
    assert len(daily_values) == 91
    assert daily_values[date(2024, 2, 29)] == (1, 160)
    assert daily_values[date(2024, 3, 1)] == (1, 161)


def test_missing_period_extends_next_span(spark):
    rows = [row for row in FIRST_QUARTER if row["periodend"] != date(2024, 3, 1)]
    last_span = (
        get_period_spans(make_df(spark, rows)).orderBy(F.desc("span_start")).first()
    )
    assert (last_span.span_start, last_span.span_end, last_span.days_in_period) == (
        date(2024, 2, 1),
        date(2024, 3, 31),
        60,
    )
    assert last_span.daily_value == 31 / 60


def test_null_period_value_produces_null_daily_values(spark):
    rows = [
        make_period_row("Week", "2024-01-01", 7.0, 7.0),
        make_period_row("Week", "2024-01-03", None),
        make_period_row("Week", "2024-01-05", 4.0),
    ]
    assert convert_to_daily_values(spark, rows) == {
        date(2024, 1, 1): (None, None),
        date(2024, 1, 2): (None, None),
        date(2024, 1, 3): (2, 2),
        date(2024, 1, 4): (2, 4),
    }


def test_late_arriving_period_changes_only_days_in_split_span(spark):
    existing_df = make_df(
        spark, [row for row in FIRST_QUARTER if row["periodend"] != date(2024, 3, 1)]
    )
    late_df = make_df(spark, [make_period_row("Month", "2024-03-01", 58.0, 189.0)])
    changes = get_changed_days(
        merge_versions(existing_df, late_df, PERIOD_KEYS, VERSION_COLUMNS)
    ).collect()
    assert (min(row.periodend for row in changes), len(changes)) == (
        date(2024, 2, 1),
        60,
    )
    assert not any(row.is_gone for row in changes)


def test_planned_row_counts_are_computed_from_periods(spark):
    rows = [
        *FIRST_QUARTER,
        make_period_row("Year", "2024-01-01", indexname="Lonely"),
        make_period_row("Week", None, ticker=None),
    ]
    assert_same_rows(
        compute_planned_row_counts(make_df(spark, rows)), [("A", 6, 2, 1, 91, 1)]
    )
