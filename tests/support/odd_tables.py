"""Small synthetic test tables dominated by edge cases.

Values are sampled from short lists, so ties, duplicates, hot keys and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeworks.plans.clicks.messages import BOOKING_FLOW

TABLES = (
    "atm_transactions",
    "atm_extract",
    "bookings",
    "booking_extract",
    "booking_updates",
    "click_messages",
    "invoice_messages",
    "invoice_archive",
    "fraud_cases",
    "documents",
    "pages",
)
ONE_LINE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        '\\"',
        "null",
        "0042",
        "#1",
    ),
    *("é", "e\u0301", "\uffee", "😀", "\ttab", "\ufeffmark", "x" * 5_000),
]
TEXTS = [*ONE_LINE_TEXTS, "two\nlines", "dos\r\nlines", "mac\rline", "\n", "nul\x00"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values, null: float = 0.06):
        return None if self.random.random() < null else self.random.choice(values)

    def text(self, *typical_values: str, odd: list[str] = TEXTS):
        return (
            self.pick(*odd)
            if self.random.random() < 0.15
            else self.pick(*typical_values)
        )

    def with_repeats(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 5)
        )
        self.random.shuffle(rows)
        return rows

    def transaction(
        self, years=(2023, 2023, 2023, 2024), odd: list[str] = TEXTS
    ) -> list:
        pick = self.pick

        def pick_text(*typical_values):
            return self.text(*typical_values, odd=odd)

        atm_id = pick(1, 1, 1, *range(2, 14), null=0)
        lat, lon = [(55.0, 10.0), (89.99, 170.0), (0.0, 179.99), (0.0, -179.99)][
            atm_id % 4
        ]
        return [
            pick(*years * 8, 0, 1, 1582, 9999, 10000),
            pick(
                *("January", "Jan", "FEBRUARY", "October", "december") * 3,
                "Unknown",
                " May",
                "",
            ),
            pick(1, 1, 1, 5, 10, 29, 30, 0, 32),
            pick_text("Monday", "Sunday"),
            pick(0, 1, 2, 3, 23, 23, 24, -1),
            pick("Active", "Inactive", "Inactive", "INACTIVE", "active", "Inactive "),
            pick_text(str(atm_id)),
            pick_text("Acme", "acme"),
            pick_text("Town"),
            pick_text("High Street"),
            pick(1, 1, 20),
            pick(1000),
            pick(lat, lat, lat - atm_id / 200, 999.0),
            pick(lon, lon, lon, lon - atm_id / 100, -180.0),
            pick_text("EUR"),
            pick_text("Visa", "visa"),
            pick(100, 250, 0, -50, 2**31 - 1),
            pick_text("Withdrawal", "Withdrawal", "withdrawal"),
            pick_text("0042"),
            pick_text("Jammed, call us"),
            *(pick(1.5, 1e-7), pick(-1e21), pick(7), pick_text("Town"), pick(273.15)),
            *(
                pick(1013),
                pick(50),
                pick(3),
                pick(180),
                pick(0.0, 0.125),
                pick(75),
                pick(800),
            ),
            pick_text("Rain", "Clear"),
            pick_text("light rain"),
        ]

    def moment(self) -> datetime:
        day = self.pick(
            *[datetime(2024, 3, 4)] * 3,
            datetime(2024, 3, 19),
            datetime(2024, 3, 25),
            null=0,
        )
        minutes = self.pick(*range(-60, 130, 10), 330, 350, 360, 380, null=0)
        return day + timedelta(
            minutes=minutes, seconds=self.pick(0, 0, 0, 1, -1, null=0)
        )

    def booking(self, odd: list[str] = TEXTS) -> list:
        pick = self.pick
        earlier_time = datetime(2023, 12, 31, 23, 50) - timedelta(
            days=pick(0, 1, 40, 366, null=0)
        )
        pickup_time = pick(
            self.moment(),
            self.moment(),
            earlier_time,
            datetime(1969, 12, 31, 23, 59),
            null=0,
        )
        pickup_time += timedelta(microseconds=pick(0, 0, 1, 999_999, null=0))
        duration = timedelta(
            seconds=pick(*(600, 601, 1200, 0.5) * 5, 0, -60, 86_400 * 900, null=0)
        )
        driver_id = pick(*range(1, 25), -3, 2**62, null=0)
        return [
            self.text(*(f"B{number}" for number in range(120)), "b1", "B1 ", odd=odd),
            pick(7, 7, 7, *range(1, 9), -1, 2**63 - 1),
            pick(driver_id),
            self.text("1.0", odd=odd),
            self.text("iOS", "IOS", "Android", odd=odd),
            pick(-0.001, 0.001, 0.005, 0.02, 90.0, 999.0),
            pick(-0.001, 0.001, 0.005, 180.0, -180.0),
            pick(0.0, 0.03, -90.0),
            pick(0.0, 0.03, 181.0),
            pick(pickup_time),
            pick(pickup_time + duration),
            pick(*map(Decimal, ("12.50", "8.01", "0.00", "-3.00", "9999999999.99"))),
            pick(*map(Decimal, ("0.00", "1.25", "-1.00")), null=0.3),
            self.text("EUR", "USD", odd=odd),
            self.text("black", "BLACK", "black ", "blue-black", odd=odd),
            pick(
                f"cab{driver_id // 2}",
                f"cab{driver_id // 2}",
                f"spare{(driver_id + 1) // 8}",
                "",
            ),
            pick(1, 5),
            pick(-1, 0, 1, 2, 5),
            pick(1, 2),
        ]

    def changes(self, count: int) -> list:
        rows = [self.booking() for _ in range(count // 3)]
        for row in rows[::3]:
            row[0] = "B1"
        start_time = datetime(2024, 4, 1)
        change_log = [
            [
                i * 7 - 50,
                start_time + timedelta(hours=self.pick(0, 1, 9, 40, null=0)),
                *row,
            ]
            for i, row in enumerate(self.random.choices(rows, k=count))
        ]
        return self.with_repeats(change_log)

    def line(self, values: list) -> str:
        """Serialize a row as a CSV line, randomly injecting invalid values or wrong field counts."""
        fields = ["" if value is None else str(value) for value in values]
        if self.random.random() < 0.3:
            bad_values = (
                "n/a",
                "null",
                "1.5",
                "+7",
                "007",
                "99999999999",
                "12,5",
                "0000-00-00",
            )
            bad_timestamps = (
                "2023-02-30 10:00:00",
                "05/01/2023",
                "2023-01-05T17:21:18.0",
                "2023-01-05",
            )
            fields[self.random.randrange(len(fields))] = self.pick(
                *bad_values, *bad_timestamps, null=0
            )
        fields = [
            '"' + f.replace('"', '""') + '"' if set(f) & set(',"') else f
            for f in fields
        ]
        row_variants = [fields] * 12 + [
            fields[:7],
            fields[:-1],
            [*fields, "extra"],
            [""],
            ["   "],
        ]
        return ",".join(self.random.choice(row_variants))

    def click(self) -> dict:
        pick = self.pick
        customer_id = pick(7, 7, 7, *range(1, 12), null=0)
        timestamp = str(self.moment())
        timestamp_variants = (
            timestamp + ".250",
            timestamp + "\n",
            timestamp.replace(" ", "T"),
            "2024-02-30 00:00:00",
        )
        flags = ("is_button_click", "is_page_view", "is_scroll_up", "is_scroll_down")
        return {
            "customer_id": pick(
                *(customer_id, str(customer_id)) * 6, "guest", 7.5, 2**63, True
            ),
            "app_version": self.text("2.10.0", "1.9"),
            pick(*["OS_version"] * 9, "os_version", null=0): pick(
                "iOS", "IOS", "iOS ", "Android"
            ),
            "lat": pick(34.1675, "-0.5", 12, "denied", "NaN", 1e-3),
            "lon": pick(-102.8943, "1e2", "12f", ""),
            "page_id": pick(
                BOOKING_FLOW.page_id, BOOKING_FLOW.page_id, *"abcdefgh", "A", ""
            ),
            "button_id": pick(
                BOOKING_FLOW.button_id, BOOKING_FLOW.button_id.upper(), "help"
            ),
            **{flag: pick("Yes", "yes", "YES", "No", "yes ") for flag in flags},
            "timestamp": pick(*[timestamp] * 8, *timestamp_variants, null=0.2),
            "timestamp\n": pick(str(self.moment()) + "\n", null=0.5),
            "crash": pick({"trace": ["a", {"lat": 1}]}, null=0.8),
        }

    def invoice(self, timestamp: datetime | str | None) -> list:
        pick = self.pick
        prices = ("0.1250", "0.0050", "2.6750", "1200.0000", "0.0001", "-1.0000")
        items = [
            [
                self.text(*"PQRS", "p"),
                self.text("Mug"),
                pick(*map(Decimal, prices), null=0.02),
                pick(1, 2, 0, -1, null=0.02),
            ]
            for _ in range(pick(0, 1, 1, 1, 2, 3, 9, null=0))
        ]
        return [
            pick(*map(str, range(250)), "007"),
            self.text("North", "North", "NORTH", "South"),
            timestamp,
            pick("ORDER", "ORDER", "ORDER", "RETURN", "order"),
            pick(*[items] * 9, [*items, None]),
        ]

    def archived_invoice(self) -> list:
        timestamp = self.moment() - timedelta(days=self.pick(0, 0, 3, 40, 400, null=0))
        *header, items = self.invoice(self.pick(timestamp))
        return [*header, items and [item and tuple(item) for item in items]]

    def invoice_payload(self, arrival: datetime) -> dict:
        timestamp = str(
            arrival
            - timedelta(seconds=self.pick(0, 0, 60, 60.5, 120, -2, 3600, null=0))
        )
        raw_timestamp = self.pick(
            *[timestamp] * 6, timestamp.replace(" ", "T"), "now", "2024-04-31 10:00:00"
        )
        invoice_no, country, _, invoice_type, items = self.invoice(None)
        invoice_no = self.pick(
            invoice_no, invoice_no, str(self.random.randrange(1000, 1100)), 1001
        )

        def make_item_payload(item: list | None):
            if item is None:
                return self.pick(5, {}, null=0.3)
            sku, title, price, quantity = item
            price = self.pick(*[price and float(price)] * 30, "free", null=0)
            quantity = self.pick(*[quantity] * 30, 1.5, "two", null=0)
            return {
                "SKU": sku,
                "title": title,
                "unit_price": price,
                "quantity": quantity,
            }

        items = items and [make_item_payload(item) for item in items]
        items = self.pick(*[items] * 20, "none", {"quantity": 1}, null=0)
        return dict(
            items=items,
            invoice_no=invoice_no,
            country=country,
            timestamp=raw_timestamp,
            type=invoice_type,
        )

    def topic(self, payloads: list[tuple[datetime, dict]]) -> list:
        """Serialize payloads as messages, corrupting some. Offsets do not follow arrival order."""
        messages = []
        for arrival, payload in payloads:
            payload = {
                name: payload[name] for name in payload if self.random.random() > 0.03
            }
            json_text = json.dumps(payload, ensure_ascii=self.random.random() < 0.5)
            escaped = json_text.replace('"9f3e', '"\\u0039f3e')
            malformed = (
                json_text[:-1],
                json_text[:40],
                json_text + "}",
                f"[{json_text}]",
                json_text[:-1] + ', "a": yes}',
            )
            value = self.pick(
                *(json_text, f" {json_text}\n", escaped) * 20,
                *malformed,
                "",
                "null",
                "{}",
                "7",
            )
            value_bytes = None if value is None else value.encode()
            messages.append([arrival, self.pick(b"7", b""), value_bytes])
        return [
            [i * 3, i % 4, *message]
            for i, message in enumerate(self.with_repeats(messages))
        ]

    def tables(self) -> dict[str, list]:
        arrivals = [
            datetime(2024, 4, 1, self.pick(11, 12, 13, null=0))
            + timedelta(seconds=self.pick(*range(-240, 660, 30), -0.001, null=0))
            for _ in range(400)
        ]
        atm_lines = [
            self.line(self.transaction((2023, 2025), ONE_LINE_TEXTS))
            for _ in range(250)
        ]
        booking_lines = [self.line(self.booking(ONE_LINE_TEXTS)) for _ in range(250)]
        return {
            "atm_transactions": self.with_repeats(
                [self.transaction() for _ in range(600)]
            ),
            "atm_extract": list(enumerate(self.with_repeats(atm_lines), 10)),
            "bookings": self.with_repeats([self.booking() for _ in range(300)]),
            "booking_extract": list(enumerate(self.with_repeats(booking_lines))),
            "booking_updates": self.changes(180),
            "click_messages": self.topic(
                [(self.moment(), self.click()) for _ in range(900)]
            ),
            "invoice_messages": self.topic(
                [(arrival, self.invoice_payload(arrival)) for arrival in arrivals]
            ),
            "invoice_archive": self.with_repeats(
                [self.archived_invoice() for _ in range(300)]
            ),
        }


def write_tables(
    output_dir: Path, reference_dir: str, rows_by_table: dict[str, list]
) -> str:
    """Write all tables using the schemas in ``reference_dir``; those with no rows given are empty."""
    for name in TABLES:
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows keyed by table name. Output is deterministic for a given seed."""
    return _EdgeCaseGenerator(seed).tables()
