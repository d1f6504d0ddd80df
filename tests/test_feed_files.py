"""Tests for file-based feeds. The edge-case and deliberately malformed text is synthetic test data."""

import itertools
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quartercast.jobs.daily import dry_run, run_daily
from quartercast.jobs.intake import ingest_deliveries
from quartercast.operators.deliveries import parse_lines
from quartercast.schemas import BIGINT, DOUBLE, FEED_SCHEMA
from quartercast.sources.deliveries import read_deliveries
from quartercast.sources.scratch import SHARED_FOLDER_SETTING, materialize
from tests.support import FIRST_QUARTER, assert_same_rows, make_df, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    '"',
    '""',
    "a,b",
    " pad ",
    "\\",
    '\\"',
    "a\nb",
    "\r",
    "a\r\nb\r\n",
    "#x",
    "東部😀",
    "\0",
]
EDGE_CASE_NUMBERS = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e22, None]
HEADER = ",".join(FEED_SCHEMA.names)


@pytest.fixture
def weekly_feed_with_an_unclosed_quote(tmp_path):
    lines = [
        f"A,I,Week,{date(2022, 1, 3) + timedelta(weeks=week)},7,{7 * week},,,,"
        for week in range(100)
    ]
    lines[3] += '"oops'
    lines[50] += '"fine, really"'
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *lines]))
    return str(tmp_path / "feed.csv")


def test_extra_delivery_columns_are_cast_by_name_or_default_to_string(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text(
        f"BATCH,ticker,Reason\n+7,A,late\n 7,B,\n7.0,C,\n{2**63},D,\n"
    )
    (tmp_path / "inbox" / "2.csv").write_text("ticker,lot.no\nE,007\n")
    deliveries = read_deliveries(spark, str(tmp_path / "inbox"))
    column_types = {"Batch": BIGINT, "share": DOUBLE}
    accepted_df = ingest_deliveries(
        *deliveries, str(tmp_path / "out"), column_types
    ).accepted
    extra_dtypes = [
        ("batch", "bigint"),
        ("lot.no", "string"),
        ("sender:reason", "string"),
        ("share", "double"),
    ]
    assert accepted_df.dtypes[-4:] == extra_dtypes
    expected = [
        ("A", 7, None, "late", None),
        ("E", None, "007", None, None),
        *((ticker, *[None] * 4) for ticker in "BCD"),
    ]
    assert_same_rows(
        accepted_df.drop("file_id", "line_no", *FEED_SCHEMA.names[1:]), expected
    )


def test_each_delivery_is_parsed_with_its_own_header(spark, tmp_path):
    for path, text in {
        "desk a+b/week 1.csv": "\N{BYTE ORDER MARK}TICKER,Value\nA,1\n\nB,2\n",
        "other/2.csv": 'value,ticker\r\n3,"C, Inc"\r\n"open\r\n',
        "other/3.csv": "ticker\n",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    files_df, lines_df = read_deliveries(spark, str(tmp_path))
    assert_same_rows(
        files_df.select("sender", "file_name", "header_line"),
        [
            ("desk a+b", "week 1.csv", "TICKER,Value"),
            ("other", "2.csv", "value,ticker"),
            ("other", "3.csv", "ticker"),
        ],
    )
    assert_same_rows(
        parse_lines(files_df, lines_df).select("line_no", "ticker", "value", "reason"),
        [
            (2, "A", 1.0, None),
            (3, None, None, "empty_line"),
            (4, "B", 2.0, None),
            (2, "C, Inc", 3.0, None),
            (3, None, None, "broken_quoting"),
        ],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text("\n".join(["value", *map(str, range(2, 2000))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        _, lines_df = read_deliveries(spark, str(tmp_path))
    assert_same_rows(
        lines_df.select("line_no", F.col("line_text").cast("long")),
        [(n, n) for n in range(2, 2000)],
    )


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    files = materialize(make_df(spark, FIRST_QUARTER)).inputFiles()
    assert files and all(shared_folder in path for path in files)
