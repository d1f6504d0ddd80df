"""Generate small versions of all standard tables with frequent nulls, ties, duplicates and malformed text.

All data, including the deliberately corrupted CSV lines, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from quartercast.schemas import FEED_SCHEMA
from tests.support import write_tables

_SERIES = [
    *((ticker, "Sales") for ticker in ("A", "a", "B ", "", "C", "\U0001f600", "Ａ")),
    ("A", 'Visits, "core"'),
    ("A", "Zero"),
    ("B ", "Net"),
    ("C", None),
    (None, "Sales"),
    (None, None),
]
_STEP_DAYS = {
    "Week": 7,
    "Month": 30,
    "Quarter": 91,
    "Year": 365,
    "Mid-month": 31,
    "Custom Quarter": 91,
    "Fortnight": 14,
    "week": 70,
    "Day": 45,
    "": 200,
    None: 150,
}
_HEADERS = [
    FEED_SCHEMA.names,
    [name.upper() for name in reversed(FEED_SCHEMA.names)],
    ["Ticker", "Indexname", "Batch", "Duration", "Periodend", "Value", "VALUE"],
    [name.upper() for name in FEED_SCHEMA.names],
    [*FEED_SCHEMA.names[:6], " remark", ""],
]
_BAD_FIELDS = [
    "n/a",
    "1,234.50",
    "1.5E+03",
    "2023-02-30",
    "1/31/2024",
    "2023-05-06 07:08:09",
    " 1",
    "NaN",
    "",
]
_FIRST_DAY = date(2022, 10, 1)
_LAST_DAY = date(2024, 12, 10)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.sometimes(0.015) else value
            for name, value in row.items()
        }

    def versions(
        self, series: tuple, duration: str | None, period_end: date
    ) -> list[dict]:
        """Generate zero or more row versions for a period. Values are multiples of 0.25 so float sums stay exact."""
        rows = []
        for _ in range(self.random.choices([0, 1, 2, 7], [5, 85, 9, 1])[0]):
            lower_bound = -400 if series[1] == "Net" else 1
            value = (
                0.0
                if series[1] == "Zero"
                else self.random.randint(lower_bound, 400) / 4
            )
            fields = [
                *series,
                duration,
                period_end,
                (
                    None
                    if series[0] == "a"
                    and (period_end.year, period_end.month)
                    in ((2023, 4), (2023, 5), (2023, 6))
                    else value
                ),
                self.random.choice([value, 100.0, 100.0 + value]),
                datetime.combine(period_end, time())
                + timedelta(days=self.random.choice([-1, 1, 1, 40])),
                self.random.choice([0.5, -0.25]),
                self.random.choice(["Healthy", "Watch"]),
                self.random.choice(
                    [None, "", " padded ", "null", 'back\\slash, "quote"']
                ),
            ]
            rows += [self.with_nulls(dict(zip(FEED_SCHEMA.names, fields)))] * (
                2 if self.sometimes(0.03) else 1
            )
        return rows

    def run(
        self,
        series: tuple,
        duration: str | None,
        start_date: date,
        end_date: date,
        step_days: int,
    ) -> list[dict]:
        period_ends = (
            start_date + timedelta(offset)
            for offset in range(0, (end_date - start_date).days + 1, step_days)
        )
        return [
            row
            for period_end in period_ends
            for row in self.versions(series, duration, period_end)
        ]

    def periods(self, start_date: date, end_date: date) -> list[dict]:
        return [
            row
            for series in _SERIES
            for duration in self.random.sample(
                list(_STEP_DAYS), self.random.randint(1, 7)
            )
            for first_period_end in [
                start_date + timedelta(self.random.choice([0, 0, 91, 210]))
            ]
            for row in self.run(
                series, duration, first_period_end, end_date, _STEP_DAYS[duration]
            )
        ]

    def days(self, start_date: date, end_date: date, ragged: int) -> list[dict]:
        def sample_offset() -> timedelta:
            return timedelta(self.random.choice([0, 0, self.random.randint(0, ragged)]))

        return [
            row
            for series in _SERIES
            for row in self.run(
                series,
                "Day",
                start_date + sample_offset(),
                end_date - sample_offset(),
                1,
            )
        ]

    def updates(self, rows: list[dict]) -> list[dict]:
        """Assign update IDs and arrival times in approximate date order, with gaps that test the 72-hour boundary."""
        sorted_rows = sorted(
            rows,
            key=lambda r: (r["periodend"] or _LAST_DAY).toordinal()
            + self.random.gauss(0, 5),
        )
        arrived_at = datetime(2024, 12, 11)
        update_rows = []
        for update_id, row in enumerate(sorted_rows):
            arrived_at += self.random.choices(
                [timedelta(), timedelta(hours=24), timedelta.resolution], [88, 10, 2]
            )[0]
            update_rows.append(row | {"update_id": update_id, "arrived_at": arrived_at})
        return update_rows

    def line(self, row: dict, header: list[str]) -> str:
        fields = [row.get(name.lower(), "extra") for name in header]
        fields = [
            self.random.choice(_BAD_FIELDS) if self.sometimes(0.01) else field
            for field in fields
        ]
        buffer = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        csv_line = buffer.getvalue()
        malformed_lines = [
            "",
            ",".join(header),
            csv_line + ',"open',
            csv_line + ',a"b',
            csv_line + ",1,2",
            csv_line[:25],
            " ",
            ",",
        ]
        return self.random.choice(malformed_lines) if self.sometimes(0.05) else csv_line

    def deliveries(self, rows: list[dict]) -> tuple[list[dict], list[dict]]:
        file_contents = [(header, []) for header in _HEADERS[:1] * 4]
        for start in range(0, len(rows), 60):
            header = self.random.choice(_HEADERS)
            csv_lines = [
                self.line(row, header)
                for row in rows[start : start + self.random.choice([3, 60])]
            ]
            file_contents += [
                (header, csv_lines),
                (header, csv_lines),
                (header, csv_lines[::-1]),
            ][: self.random.randint(1, 3)]
        file_rows = []
        line_rows = [
            {"file_id": -1, "line_no": 2, "line_text": "A,Sales,Day,2024-01-01,1,1"}
        ]
        for file_id, (header, csv_lines) in enumerate(file_contents):
            file_rows.append(
                {
                    "file_id": file_id,
                    "sender": self.random.choice(["one", "one", "one", "One"]),
                    "file_name": f"{file_id % 7}.csv",
                    "arrived_at": datetime(2024, 12, self.random.randint(1, 9)),
                    "header_line": ",".join(header),
                    "declared_rows": self.random.choice([None, len(csv_lines), 10]),
                }
            )
            stride = self.random.choice([1, 1, 9_000])
            line_rows += [
                {"file_id": file_id, "line_no": 2 + index * stride, "line_text": text}
                for index, text in enumerate(csv_lines)
            ]
        return file_rows, line_rows

    def official_totals(self) -> list[dict]:
        quarter_ends = [
            date(year, month, 1) - timedelta(1)
            for year in (2023, 2024, 2025)
            for month in (1, 4, 5, 7, 10)
        ]
        return [
            self.with_nulls(
                {
                    "ticker": ticker,
                    "indexname": indexname,
                    "quarter_end": quarter_end,
                    "official_value": self.random.choice(
                        [0.0, -50.0, *range(4000, 4600, 50)]
                    ),
                    "published_at": self.random.choice(
                        [None, datetime(2025, 1, 1), datetime(2025, 2, 1)]
                    ),
                }
            )
            for ticker, indexname in _SERIES
            for quarter_end in quarter_ends
            for _ in range(self.random.randint(0, 3))
        ]


def write_messy_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _MessyDataGenerator(seed)
    sample = generator.random.sample
    period_feed = generator.periods(_FIRST_DAY, _LAST_DAY)
    day_feed = generator.days(_FIRST_DAY, _LAST_DAY, ragged=350)
    day_updates = generator.updates(
        generator.days(date(2024, 11, 20), date(2025, 3, 10), ragged=30)
        + sample(day_feed, 50)
    )
    file_rows, line_rows = generator.deliveries(period_feed[:600] + day_feed[:900])
    return write_tables(
        output_dir,
        period_feed=sample(period_feed, len(period_feed)),
        day_feed=sample(day_feed, len(day_feed)),
        period_updates=generator.updates(
            generator.periods(date(2024, 10, 1), date(2025, 3, 10))
            + sample(period_feed, 50)
        ),
        day_updates=day_updates + sample(day_updates, 40),
        feed_files=file_rows,
        feed_lines=line_rows,
        official_totals=generator.official_totals(),
        cadence_ranks=[
            {
                "duration": duration,
                "duration_rank": rank,
                "max_days": _STEP_DAYS[duration],
            }
            for duration, rank in {
                "Fortnight": 1,
                "Month": 2,
                "Mid-month": 2,
                "Week": 1000,
            }.items()
        ],
    )
