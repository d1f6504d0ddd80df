"""End-to-end CLI tests using input and output files."""

import csv
import json
from datetime import date

import pytest

from quartercast.cli import main
from quartercast.streaming.feeds import INGESTED
from tests.support import assert_same_rows, days


def read_csv_records(path) -> list[dict]:
    return list(csv.DictReader(path.read_text().splitlines()))


def test_extra_columns_keep_declared_type(spark, tmp_path):
    schema = "TICKER string, INDEXNAME string, DURATION string, PERIODEND date, VALUE int, CUMULATIVEVALUE int, LOT int"
    header = ",".join(column.split()[0] for column in schema.split(","))
    (tmp_path / "in.csv").write_text(
        f"{header}\nA,I,Week,2024-01-01,0,0,5\nA,I,Week,2024-01-02,7,7,5\n"
    )
    output = str(tmp_path / "days.parquet")
    assert (
        main(
            [
                "daily",
                "--input",
                str(tmp_path / "in.csv"),
                "--output",
                output,
                "--schema",
                schema,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).dtypes[-1] == ("LOT", "int")
    assert_same_rows(
        spark.read.parquet(output),
        [("A", "I", "Day", date(2024, 1, 1), 7.0, 7.0, None)],
    )
