"""Generate a small dataset dominated by edge cases. All values are synthetic test data,
including the card numbers and the deliberately corrupted text."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources import schemas
from tillwatch.sources.files import BYTE_ORDER_MARK

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTIONS,
    "fraud_labels": schemas.LABELS,
    "cardholders": schemas.CARDHOLDERS,
    "payment_cards": schemas.CARDS,
    "merchants": schemas.MERCHANTS,
    "state_boundaries": schemas.BOUNDARY_FEATURES,
    "export_lines": schemas.EXPORT_LINES,
    "raw_messages": schemas.MESSAGES,
    "scored_messages": schemas.MESSAGES,
    "holdout_scores": schemas.HOLDOUT_SCORES,
    "trial_scores": schemas.TRIAL_SCORES,
}

MISSING_VALUES = [None, "", "  "]
VALID_AMOUNTS = [
    "$0",
    "$-1",
    "-$77",
    "$1,234.50",
    " $8.5 ",
    "$800",
    "$1",
    "$200000",
    "$0.01",
    "$1,500,000.99",
    "$3",
]
INVALID_AMOUNTS = [
    "USD 12.50",
    "$1.234",
    "1e3",
    "$5.",
    "+5",
    "$5\n",
    "1234567890123",
    "$",
    *MISSING_VALUES,
]
ZIPS = [
    "731",
    "00731",
    "731.0",
    "731.00",
    "0",
    " 731",
    "-731",
    "1234567890",
    "K1-2Q",
    *MISSING_VALUES,
]
STATES = [
    "XD",
    "xd",
    "XD ",
    "Online",
    "Unknown",
    "É",
    "*",
    "$",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    *MISSING_VALUES,
]
USE_CHIP_VALUES = [
    "Swipe Transaction",
    "Swipe Transaction ",
    "swipe transaction",
    "Chip Transaction",
    *MISSING_VALUES,
]
FREE_TEXT = [
    '1 "Elm", Apt. $5',
    " outer ",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    '"',
    "#1",
    "ü",
    "\t",
    *MISSING_VALUES,
]
INVALID_TIMESTAMPS = [
    "2019-02-30 10:15:00",
    "2019-01-07 24:00:00",
    "2019-01-07 10:00:60",
    "2019-01-07T10:00:00",
    "2019-01-07 10:00:00.5",
    "2019-01-07 10:00:00 ",
    "2019-1-7 10:00:00",
    "2019-01-07",
    *MISSING_VALUES,
]
SCORES = [
    0.0,
    1.0,
    0.5,
    0.9,
    0.99,
    0.995,
    0.99816559,
    0.56802705,
    1e-300,
    -0.1,
    1.1,
    math.nan,
    math.inf,
    None,
]

# The night daylight saving time began in North America.
START = datetime(2019, 3, 9, 22)


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet table to a data directory. Timestamps are stored without a time zone."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name], timestamp_utc=False)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
    )


def feature(
    state_code: str | None, name: str | None, geometry_type: str, coordinates: list
) -> str:
    """Return a serialized GeoJSON feature."""
    properties = {"STUSPS": state_code, "NAME": name, "STATEFP": "01"}
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


def make_square_ring(low: float, high: float) -> list[list[float]]:
    """Return the coordinates of a closed square ring."""
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


class _RowGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def party(self, num_ids: int) -> int | None:
        return self.mostly(
            self.choice([0, self.randrange(num_ids)]), [None, -1, 2**62], 0.08
        )

    def time(self, timestamp: datetime) -> str | None:
        text = timestamp.isoformat(" ") + self.choice(["", "", ".000", ".001"])
        return self.mostly(text, [*INVALID_TIMESTAMPS, "1969-12-31 23:59:59.999"], 0.1)

    def transaction(self, row_id: int) -> tuple:
        return (
            row_id,
            self.time(START + timedelta(minutes=30 * self.randrange(120))),
            self.party(6),
            self.party(8),
            self.mostly(self.choice(VALID_AMOUNTS), INVALID_AMOUNTS),
            self.choice(USE_CHIP_VALUES),
            self.party(12),
            self.choice(['Port "A", East', " ", "Yarborough", None]),
            self.choice(STATES),
            self.choice(ZIPS),
            self.choice([5411, 7, None]),
            self.mostly(self.choice(MISSING_VALUES), ["Wrong PIN,Funds Too Low", "-"]),
        )

    def cardholder(self, row_id: int) -> tuple:
        coords = [
            self.mostly(
                self.randrange(-2, 20) / 2, [None, math.nan, math.inf, 1e300], 0.05
            )
            for _ in range(2)
        ]
        amounts = [
            self.mostly(self.choice(VALID_AMOUNTS), INVALID_AMOUNTS) for _ in range(3)
        ]
        age = self.choice([19, 20, 39, 59, 60, -1, None])
        gender = self.choice(["Male", "Female", "male", "$", None])
        return (
            row_id,
            age,
            65,
            1980,
            None,
            gender,
            self.choice(FREE_TEXT),
            *coords,
            *amounts,
            self.mostly(700, [None]),
            2,
        )

    def card(self, row_id: int) -> tuple:
        return (
            row_id,
            self.mostly(self.choice([0, self.randrange(6)]), [None, -1], 0.3),
            self.choice(["Visa", "Amex", "visa", "Vi$a", *MISSING_VALUES]),
            self.choice(["Credit", "Debit (Prepaid)", "Charge", None]),
            f"{row_id:016}",
            "01/2030",
            7,
            self.choice(["YES", "YES", "yes", "NO", *MISSING_VALUES]),
            self.choice([1, 2, None]),
            self.mostly(self.choice(VALID_AMOUNTS), INVALID_AMOUNTS),
            self.choice(["02/2001", *MISSING_VALUES]),
            self.choice([2005, 2031, None]),
            "No",
        )

    def merchant(self, row_id: int) -> tuple:
        mcc = self.choice([5411, None])
        return (
            row_id,
            self.choice(FREE_TEXT),
            self.choice(STATES),
            self.choice(ZIPS),
            mcc,
            self.choice(FREE_TEXT),
        )

    def export_line(self, row_id: int) -> str:
        buffer = io.StringIO()
        values = list(self.transaction(row_id))
        for position in (0, 2, 10):
            values[position] = self.mostly(
                values[position], ["#1", "1.0", "", 2**63, -(2**63)]
            )
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(values)
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        header = ",".join(schemas.TRANSACTIONS.names)
        truncated = line[: self.randrange(len(line))]
        return self.mostly(
            line,
            [
                "",
                " ",
                header,
                BYTE_ORDER_MARK + header,
                line + ",",
                truncated,
                truncated,
            ],
            0.3,
        )

    def message(self, index: int) -> tuple:
        arrival = START + timedelta(minutes=10 * index)
        delay = timedelta(
            minutes=self.choice([0, 0, 0, 1, 15, 16, 60, 1440, 1500, 2200, -30])
        )
        event = {
            "id": self.mostly(
                self.choice([index, index, index // 2, 3]),
                [None, "7", 1.5, 2**63, True],
                0.08,
            ),
            "order_time": self.time(arrival - delay),
            "client_id": self.party(6),
            "card_id": self.party(8),
            "merchant_id": self.party(12),
            "amount": self.mostly(
                self.choice([5, -7.25, 1.005, -0.125, 0]),
                [None, "5", math.nan, 1e12, False, [1]],
            ),
            "use_chip": self.choice([*USE_CHIP_VALUES, 5]),
            "error": self.mostly(
                "-",
                [
                    None,
                    math.nan,
                    "NaN",
                    "",
                    " -",
                    'said "NaN" \\',
                    "bloqué",
                    0,
                    {"a": 1},
                ],
            ),
            "order_id": self.choice([None, 12, "12"]),
            "terminal": {"id": 1, "amount": 2},
            **{
                flag: self.mostly(
                    self.choice([0, 1, True, False]), [None, 2, "true", "1"]
                )
                for flag in ("is_valid", "is_fraud", "is_severe_fraud")
            },
        }
        fields = [field for field in event.items() if self.random() > 0.01]
        self.shuffle(fields)
        payload = json.dumps(
            dict(fields),
            indent=self.choice([None, 1]),
            ensure_ascii=self.choice([True, False]),
        )
        malformed = [
            None,
            "",
            "null",
            "5",
            "{}",
            f"[{payload}]",
            payload[:-1],
            payload[:40],
            f"{payload} x",
            payload * 2,
        ]
        return (
            5 * index - 7,
            arrival + timedelta(microseconds=999_999),
            None,
            self.mostly(payload, malformed, 0.1),
        )

    def holdout_row(self, row_id: int) -> tuple:
        label = self.mostly(int(self.random() < 0.3), [None, 2], 0.05)
        scores = [
            self.mostly(round(self.random() ** (0.2 if label else 3), 2), SCORES, 0.1)
            for _ in range(2)
        ]
        return (
            row_id,
            label,
            *(scores if label else [score and min(score, 0.99) for score in scores]),
        )


def write_edge_case_data(data_dir: Path, seed: int = 5) -> None:
    """Write every table to a data directory, populated with edge cases."""
    generator = _RowGenerator(seed)
    transactions = [
        generator.transaction(row_id)
        for row_id in generator.sample(range(-50, 600), 400)
    ]
    boundaries = [
        feature("AA", "Replaced", "Polygon", [make_square_ring(-100, 100)]),
        feature(
            "BB",
            "Lake and island",
            "MultiPolygon",
            [
                [make_square_ring(0, 6), make_square_ring(1, 5)[::-1]],
                [make_square_ring(2, 4)],
            ],
        ),
        feature(
            "AA",
            "Notched",
            "Polygon",
            [[[5, 0], [9, 0], [9, 8], [7, 4], [5, 8], [5, 0]]],
        ),
        feature("aa", "Far", "Polygon", [make_square_ring(500, 600)]),
        feature("AA", "", "Polygon", [make_square_ring(-100, 100)]),
        feature(None, "Nameless", "Polygon", [make_square_ring(-100, 100)]),
        feature("CC", "Spot", "Point", [1, 2]),
        '{"properties": {"STUSPS": "DD", "NAME": "Shapeless"}, "geometry": null}',
        "[]",
        '{"properties": ',
    ]
    labels = ["Yes", "No", "No", "No", "yes", "No ", None]
    tables = {
        "card_transactions": transactions + generator.choices(transactions, k=60),
        "fraud_labels": [
            (row_id, generator.choice(labels))
            for row_id in generator.sample(range(-50, 620), 450)
        ],
        "cardholders": map(generator.cardholder, range(250)),
        "payment_cards": map(generator.card, range(30)),
        "merchants": map(generator.merchant, range(40)),
        "state_boundaries": enumerate(boundaries),
        "export_lines": [
            (line, f"export_{line // 100}.csv", generator.export_line(line))
            for line in range(300)
        ],
        "raw_messages": map(generator.message, range(400)),
        "scored_messages": map(generator.message, range(280)),
        "holdout_scores": map(generator.holdout_row, range(300)),
        "trial_scores": [
            (
                row_id,
                f"trial {trial}",
                generator.mostly(round(generator.random() ** 0.2, 3), SCORES),
            )
            for trial in range(13)
            for row_id in generator.sample(range(320), 1 + 8 * trial)
        ],
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)


def write_empty_data(data_dir: Path) -> None:
    """Write every table to a data directory with no rows."""
    for table_name in TABLE_SCHEMAS:
        write_table(data_dir, table_name, [])
