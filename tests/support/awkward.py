"""Synthetic source tables that cover edge cases while satisfying their key constraints.

The data includes nulls throughout, duplicate rows, hot keys, ties, extreme amounts, confusable
strings, gaps in all ID sequences, and timestamps before 1970 and during DST transitions.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from starloom import schemas
from starloom.ingest.records import TRIP_FIELDS
from tests.support.rows import HEADER, parse_timestamp, write_source

SOURCES = [
    value for value in vars(schemas).values() if isinstance(value, schemas.Source)
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffee",
    "\U0001f44d",
    "NULL",
    'x,"y"',
]
EDGE_CASE_AMOUNTS = [
    0,
    "0.01",
    -3,
    1,
    5,
    "2.30",
    10,
    "10.01",
    16,
    "12.35",
    250,
    "99999999.99",
]
EDGE_CASE_TIMESTAMPS = [
    parse_timestamp("1969-12-31 23:59:30"),
    parse_timestamp("2023-11-05 01:30:00"),
    parse_timestamp("2023-12-31 23:59:00"),
    parse_timestamp("2024-02-29 12:00:00.250"),
    parse_timestamp("2024-03-03 02:00:00"),
    parse_timestamp("2024-03-09 02:00:00"),
    parse_timestamp("2024-03-09 20:00:00"),
    parse_timestamp("2024-03-10 02:00:00"),
]
# Deliberately malformed or unusual CSV field values.
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "nan",
        "NULL",
        "1.0",
        "1e2",
        " +007 ",
        "-.005",
        "5.",
        "1,5",
        "1_0",
        "0x1F",
        "1d",
    ],
    "\N{ARABIC-INDIC DIGIT ONE}",
    *[
        "9999999999.995",
        "99999999999999999999",
        "2024-2-30 1:2:3",
        "2024-3-10 2:3:4",
        "2024-03-10",
    ],
    *["2024-01-01T00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60", 'say "no"'],
]
RUN_NUMBERS = [-2, 3, 4, 9, 10, 17]


def write_empty_tables(source_dir: Path) -> None:
    for source in SOURCES:
        write_source(source_dir, source, [])


def write_edge_case_tables(source_dir: Path, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    files, lines = generator.deliveries()
    tables = {
        schemas.RAW_TRIPS.name: [
            generator.trip(n) for n in [*range(-5, 700), 2**63 - 1, -(2**63)]
        ],
        schemas.RAW_ORDERS.name: generator.orders(),
        schemas.TRIP_EXTRACTS.name: generator.extracts(),
        schemas.BUILD_RUNS.name: [
            {"run_no": n, "started_at": generator.moment()} for n in range(11)
        ],
        schemas.TRIP_FILES.name: files,
        schemas.TRIP_LINES.name: lines,
        schemas.TAXI_ZONES.name: generator.zones(),
        schemas.RUN_LOG.name: generator.run_log(),
    }
    for source in SOURCES:
        rows = tables[source.name]
        generator.shuffle(rows)
        for part in range(3):
            write_source(source_dir, source, rows[part::3])


class _EdgeCaseGenerator(Random):
    def maybe(self, values: list) -> object:
        return None if self.random() < 0.1 else self.choice(values)

    def key(self, cardinality: int) -> str | None:
        return self.maybe(
            ["hot", self.choice(EDGE_CASE_STRINGS), f"k{self.randrange(cardinality)}"]
        )

    def moment(self) -> datetime:
        offset = timedelta(
            seconds=30 * self.randrange(6), microseconds=self.choice([0, 0, 1])
        )
        return self.choice(EDGE_CASE_TIMESTAMPS) + offset

    def trip(self, trip_id: int) -> dict:
        pickup = self.moment()
        duration = timedelta(
            seconds=self.choice([-90, 0, 30, 60, 61, 90, 150, 700_000])
        )
        return {
            "trip_id": trip_id,
            "pickup_datetime": self.maybe([pickup]),
            "dropoff_datetime": self.maybe([pickup + duration]),
            "passenger_count": self.maybe([1, 1, 2, 0, 2**31 - 1]),
            "trip_distance": self.maybe([*EDGE_CASE_AMOUNTS, *[2] * 12]),
            "fare_amount": self.maybe(EDGE_CASE_AMOUNTS),
            "tip_amount": self.maybe(EDGE_CASE_AMOUNTS),
            "total_amount": self.maybe([*EDGE_CASE_AMOUNTS, *[9] * 12]),
            "trip_duration_min": self.maybe(
                [-90, 0, 1, 12, 59, 90, 180, 181, 2**31 - 1]
            ),
            "loaded_at": self.maybe([self.moment()]),
        }

    def orders(self) -> list[dict]:
        rows = [
            {
                "order_id": self.key(120),
                "item_no": self.maybe([1, 2]),
                "customer_id": self.maybe(
                    [f"c{self.randrange(150)}", self.choice(EDGE_CASE_STRINGS)]
                ),
                "customer_city": self.maybe(EDGE_CASE_STRINGS[5:9]),
                "customer_state": self.maybe(["", "a"]),
                "product_id": self.key(90),
                "product_category_name_english": self.maybe(["", "a"]),
                "order_status": self.maybe(
                    ["Delivered", "delivered ", *["delivered"] * 20]
                ),
                "order_purchase_timestamp": self.maybe([self.moment()]),
                "payment_no": self.maybe([1, 2]),
                "payment_type": self.maybe(EDGE_CASE_STRINGS[:2]),
                "payment_value": self.maybe(EDGE_CASE_AMOUNTS),
                "price": self.maybe(EDGE_CASE_AMOUNTS),
                "freight_value": self.maybe(EDGE_CASE_AMOUNTS[:4]),
                "review_score": self.maybe([1, 3, 5]),
                "review_comment": self.maybe(EDGE_CASE_STRINGS),
                "is_late_delivery": self.maybe([True, False]),
            }
            for _ in range(900)
        ]
        return rows + self.choices(rows, k=100)

    def extracts(self) -> list[dict]:
        trips_by_id = {n: self.trip(n) for n in range(80)}
        rows = []
        for run_index, run_no in enumerate(RUN_NUMBERS):
            for trip_id, row in trips_by_id.items():
                if self.random() < 0.3:
                    name, value = self.choice(list(self.trip(trip_id).items()))
                    row[name] = value
                if run_index % 3 and self.random() < 0.2:
                    row["loaded_at"] = EDGE_CASE_TIMESTAMPS[-1] + timedelta(
                        days=run_index
                    )
                if self.random() < 0.8:
                    rows.append(row | {"run_no": run_no})
        return rows

    def deliveries(self) -> tuple[list[dict], list[dict]]:
        file_specs = [
            (HEADER, 160),
            (",".join(f'"{name}"' for name in reversed(TRIP_FIELDS)), 130),
            (f'tip_amount,"a,b",,{HEADER}', 150),
            (HEADER.replace("trip_id", "Trip_Id"), 120),
            (HEADER, 40),
            (HEADER, 0),
        ]
        files, lines = [], []
        for file_index, (header, line_count) in enumerate(file_specs):
            file_id = 7 - 3 * file_index
            files.append(
                {
                    "file_id": file_id,
                    "file_name": "same name.csv",
                    "run_date": date(2024, 3, 9),
                    "arrived_at": EDGE_CASE_TIMESTAMPS[-1 - file_index % 2],
                    "header_line": header,
                }
            )
            lines += [
                {
                    "file_id": file_id,
                    "line_no": 3 * n - 5,
                    "line_text": self.line(header),
                }
                for n in range(line_count)
            ]
        return files, lines

    def line(self, header: str) -> str:
        if self.random() < 0.06:
            return self.choice(["", " ", header, "1,2"])
        values = {name: self.choice(EDGE_CASE_AMOUNTS[:5]) for name in TRIP_FIELDS} | {
            "trip_id": self.choice(
                [1000, self.randrange(690, 720), self.randrange(1000, 1200)]
            ),
            "passenger_count": self.randrange(3),
            "pickup_datetime": self.moment().replace(microsecond=0),
            "dropoff_datetime": self.moment().replace(microsecond=0),
        }
        fields = [
            values.get(name, 'a "note", too') for name in next(csv.reader([header]))
        ]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(EDGE_CASE_FIELDS)
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        extra_fields = self.choice([[], [9]])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            fields + extra_fields
        )
        return buffer.getvalue()

    def zones(self) -> list[dict]:
        names = [
            *EDGE_CASE_STRINGS,
            None,
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\n",
            "#1",
            "back\\",
            '"',
            '""',
            "\tx",
        ]
        return [
            {"zone_id": 2**40 - n, "zone_name": name, "borough": self.choice(names)}
            for n, name in enumerate(names)
        ]

    def run_log(self) -> list[dict]:
        return [
            {
                "id": 3 * n - 20,
                "run_date": date(2024, 2, 25) + timedelta(days=self.randrange(20)),
                "status": self.maybe(["LOADED", "SKIPPED", "SUCCESS", "loaded"]),
                "created_at": self.maybe([self.moment()]),
            }
            for n in range(25)
        ]
