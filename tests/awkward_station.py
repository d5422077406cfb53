"""Generate a small random station dataset covering the edge cases that the data model allows.

It includes orphaned foreign keys, ties, nulls, negative and very large values, inconsistent
spellings, duplicate records, timestamps in a daylight-saving gap, and a hot key with a third of the
rows wherever a key can repeat. All names, card numbers and corrupted payloads are synthetic.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from coachyard.schema.column_types import Amount, Text, Timestamp, Integer
from coachyard.schema.tables import DECLARED_TABLES, TABLES, TRIPS

TERMINALS = [
    "Ash",
    "ash",
    "Ash ",
    "Birch",
    "Čedar",
    "Čedar",
    "Elm 100%",
    "\U0001f68c",
    "Ａ",
]
TRIP_STATUSES = ["End"] * 5 + [
    "END",
    "End ",
    "Scheduled",
    "Scheduled",
    "scheduled",
    "Planning",
]
TRIP_STATUSES += ["Planning", "PLANNING", "CANCELLED", "Cancelled", "Delayed"]
LINE_STATUSES = ["Booked"] * 12 + [
    "booked",
    "Transferred",
    "Booked ",
    "Refunded",
    "Expired",
]
REQUESTED_STATUSES = [
    "Scheduled",
    "scheduled",
    "Cancelled",
    "CANCELLED",
    "Planning",
    " End",
    "",
    None,
]
PAYMENT_METHODS = ["Card", "card", "Cash", "Card "]
PRICES = [
    "10.00",
    "10.01",
    "25.50",
    "25.50",
    "40.00",
    "0.00",
    "-3.25",
    "99999.99",
    "1.99",
]
HOT_TRIP = {
    "trip_id": 1,
    "trip_status": "Planning",
    "available_seats": -20,
    "bus_id": 1,
}
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 23, 0, 0, 500000),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 3, 15),
    datetime(2025, 7, 1),
    datetime(2025, 12, 31),
    datetime(2025, 12, 31, 0, 0, 1),
    datetime(2026, 1, 15),
    datetime(2026, 2, 1, 9, 30),
]
EDGE_CASE_NUMBER_STRINGS = [
    " 7",
    "7 ",
    "7\n",
    "+7",
    "1e2",
    "7.",
    ".5",
    "--7",
    "٧",
    "n/a",
    "7.5",
    "-0",
    "007",
]
EDGE_CASE_NUMBER_STRINGS += [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9" * 500,
]
EDGE_CASE_NUMBER_STRINGS += [
    "0" * 500 + "3",
    "-0.004",
    "-0.005",
    "999.994",
    "999.995",
    "0." + "9" * 500,
    "-1",
]
EDGE_CASE_NUMBER_STRINGS += ["99", "100", "999", "1000", "99999.995", "0.0000005"]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "31/02/2025",
    "29/02/2024",
    "29/02/2025",
    "1/3/2025",
    "2025-03-10",
    "01/01/0000",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "10/03/2025 24:00:00",
    "10/03/2025 10:00:60",
    "10/03/2025 10:00",
    "10/03/2025\n",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "00/03/2025",
    "10/13/2025",
    "31/12/9999 23:59:59",
    "01/01/0001",
]
VALID_TIMESTAMP_STRINGS = [
    "29/03/2025 14:30:00",
    "30/03/2025 02:30:00",
    "30/03/2025 02:30:01",
    "30/03/2025",
]
VALID_TIMESTAMP_STRINGS += ["30/03/2025 03:15:00", "30/03/2025 08:00:00", "01/07/2025"]


class _RandomDataGenerator(Random):
    def key(self, count: int) -> int:
        """Return hot key 1 a third of the time, otherwise a random, possibly orphaned, key."""
        return 1 if self.random() < 1 / 3 else self.randint(0, count + 1)

    def moment(self) -> datetime:
        if self.random() < 0.6:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return datetime(2023, 10, 1) + timedelta(hours=self.randrange(21000))

    def maybe(self, value, probability: float):
        return value if self.random() < probability else None

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Simulate at-least-once delivery: repeat some rows once and one many times, then shuffle."""
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 50
        return self.sample(rows, len(rows))


def _generate_trip(rng: _RandomDataGenerator) -> dict:
    start, end = ("Ash", "Birch") if rng.random() < 0.4 else rng.choices(TERMINALS, k=2)
    return {
        "trip_date_time": rng.moment(),
        "start_terminal": start,
        "end_terminal": end,
        "distance": Decimal(
            rng.choice(["0", "-20", "12.34", "50", "100", "100", "333.33"])
        ),
        "available_seats": rng.choice([-20, -3, 0, 3, 10, 14, 15, 21, 24, 30, 45, 999]),
        "trip_status": rng.choice(TRIP_STATUSES),
        "bus_id": rng.key(30),
    }


def _generate_request(rng: _RandomDataGenerator, index: int) -> dict:
    trip_id = rng.key(150)
    end_statuses = ["End", "end"] if trip_id != 1 or index > 1100 else []
    only_tickets = trip_id == 1 and index < 500
    kinds = (
        ["TICKETS"]
        if only_tickets
        else ["TICKETS"] * 4 + ["STATUS"] * 6 + ["CANCEL", "cancel"]
    )
    return {
        "request_id": index**3 - 1000,
        "request_kind": rng.choice(kinds),
        "trip_id": rng.maybe(trip_id, 0.9),
        "price": rng.maybe(rng.choice(PRICES), 0.95),
        "quantity": rng.choice([None, 0, -1, 1, 2, 5, 5, 9, 9, 9, 17, 40, 2**31 - 1]),
        "new_status": rng.choice(REQUESTED_STATUSES + end_statuses),
        "user_id": f"desk{index % 3}",
    }


def _generate_changes(rng: _RandomDataGenerator) -> list[dict]:
    def generate_row_image() -> dict | None:
        return rng.maybe(
            {name: rng.maybe(v, 0.93) for name, v in _generate_trip(rng).items()}, 0.93
        )

    latest_by_trip, changes = {}, []
    for index in range(600):
        trip_id = rng.key(170)
        old_row = (
            latest_by_trip.get(trip_id) if rng.random() < 0.8 else generate_row_image()
        )
        latest_by_trip[trip_id] = rng.choice(
            [generate_row_image()] * 8 + [old_row, dict.fromkeys(TRIPS.attributes)]
        )
        changes.append(
            {
                "change_seq": index * 7 - 100,
                "trans_action": rng.choice(
                    ["UPDATE"] * 7 + ["INSERT", "DELETE", "update"]
                ),
                "trip_id": trip_id,
                "old_row": old_row,
                "new_row": latest_by_trip[trip_id],
                "changed_at": rng.moment(),
            }
        )
    return changes


def _generate_staged_row(rng: _RandomDataGenerator, row_id: int) -> dict:
    oversampled_tables = [
        TABLES[name] for name in ("trips", "tickets", "staffs", "driver_lists")
    ]
    table = rng.choice([*DECLARED_TABLES, *oversampled_tables, *oversampled_tables])
    values = {}
    for field in table.fields:
        if isinstance(field.type, Text):
            max_length = field.type.length
            valid_values = ["x", 'a "}{" \\ b'[:max_length], " "]
            edge_cases = ["\U0001f68c" * max_length, "x" * max_length + " "]
        elif isinstance(field.type, Timestamp):
            valid_values = VALID_TIMESTAMP_STRINGS
            edge_cases = EDGE_CASE_TIMESTAMP_STRINGS
        elif isinstance(field.type, Amount):
            valid_values = ["10", "25.5", "10.005"]
            edge_cases = EDGE_CASE_NUMBER_STRINGS
        elif isinstance(field.type, Integer):
            valid_values = ["0", "7", "7", "14"]
            edge_cases = EDGE_CASE_NUMBER_STRINGS
        else:
            valid_values = [str(rng.key(200 if field.name == "trip_id" else 45))]
            edge_cases = EDGE_CASE_NUMBER_STRINGS
        if rng.random() > (0.3 if field.default else 0.01):
            values[field.name] = rng.choice(
                [*edge_cases, None, ""] if rng.random() < 0.06 else valid_values
            )
    payload = json.dumps({**values, "Note": "ignored"}, ensure_ascii=rng.random() < 0.5)
    edge_case_payloads = [
        None,
        "",
        "[]",
        "null",
        "{}",
        f"[{payload}]",
        payload[:-1],
        f" {payload}\n",
    ]
    edge_case_payloads += [
        payload + "}",
        payload + payload,
        payload + " x",
        payload.replace('"', "'"),
    ]
    invalid_table_names = [None, "", "lockers", table.name.upper()]
    return {
        "row_id": row_id,
        "table_name": (
            rng.choice(invalid_table_names) if rng.random() < 0.02 else table.name
        ),
        "payload": rng.choice(edge_case_payloads) if rng.random() < 0.05 else payload,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def generate_rows(key_column: str, count: int, row_factory) -> list[dict]:
        return [{key_column: row_id, **row_factory()} for row_id in range(1, count + 1)]

    def generate_booking_detail() -> dict:
        return {
            "passenger_ic": rng.choice(
                ["UNKNOWN", "unknown", "", f"c{rng.randrange(4000)}"]
            ),
            "status": rng.choice(LINE_STATUSES),
            "extension_id": rng.maybe(rng.key(60), 0.55),
            "refund_id": rng.maybe(rng.key(300), 0.08),
        }

    def generate_ticket() -> dict:
        return {
            "seat_no": rng.choice(["OPEN", *(f"S{n}" for n in range(30))]),
            "price": rng.choice(PRICES),
            "trip_id": rng.key(rng.choice([30, 150])),
        }

    booking_ticket_pairs = {
        (rng.key(900), rng.key(4000) if n % 9 == 0 else n % 4003) for n in range(5000)
    }
    return {
        "companies": generate_rows(
            "company_id",
            6,
            lambda: {
                "company_name": rng.choice(
                    ["Acme", "Acme", "acme", "Zed %s", "Étoile " * 20]
                ),
                "company_revenue": rng.choice(["0", "-9000000", "9999999999.99"]),
            },
        ),
        "buses": generate_rows(
            "bus_id",
            30,
            lambda: {
                "bus_capacity": rng.choice([-5, 10, 20, 40, 40, 60, 1200]),
                "bus_type": rng.choice(["Standard", "standard", "Sleeper"]),
                "travelled_distance": rng.choice(["0", "99999999.99"]),
                "joined_date": rng.moment(),
                "company_id": rng.key(5),
            },
        ),
        "trips": [
            _generate_trip(rng) | HOT_TRIP,
            *generate_rows("trip_id", 150, lambda: _generate_trip(rng))[1:],
        ],
        "tickets": generate_rows("ticket_id", 4000, generate_ticket),
        "booking_details": [
            {"booking_id": b, "ticket_id": t, **generate_booking_detail()}
            for b, t in sorted(booking_ticket_pairs)
        ],
        "bookings": generate_rows(
            "booking_id",
            880,
            lambda: {
                "booking_date_time": rng.moment(),
                "member_id": rng.key(400),
                "payment_id": rng.key(500),
            },
        ),
        "payments": generate_rows(
            "payment_id",
            480,
            lambda: {
                "payment_date_time": rng.moment()
                + timedelta(days=rng.choice([-1, 0, 1])),
                "payment_amount": rng.choice(PRICES),
                "payment_method": rng.choice(PAYMENT_METHODS),
            },
        ),
        "ticket_extensions": generate_rows(
            "extension_id",
            55,
            lambda: {
                "extend_from": rng.moment(),
                "extend_to": rng.moment(),
                "extension_fees": rng.choice(["5", "-1", "999.99"]),
            },
        ),
        "refunds": generate_rows(
            "refund_id",
            280,
            lambda: {
                "refund_date_time": rng.moment(),
                "refund_amount": rng.choice(PRICES),
                "refund_method": rng.choice(PAYMENT_METHODS),
            },
        ),
        "trip_requests": rng.delivered(
            [_generate_request(rng, index) for index in range(1200)]
        ),
        "trip_changes": rng.delivered(_generate_changes(rng)),
        "staged_rows": rng.delivered(
            [_generate_staged_row(rng, 3 * n - 30) for n in range(2000)]
        ),
    }
