"""Generate a small shop dataset dense with edge cases, nulls, duplicate keys and duplicate rows.

All names, email addresses and malformed lines are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from ordermill.model import ORDERS, STATUSES

EDGE_CASE_EMAILS = (
    None,
    "",
    " ",
    "n/a",
    "a@b.c",
    "zoë@shop.test",
    "a..b@shop.test",
    "till@shop.test",
)
NAMES = (
    None,
    "",
    " Ada Quill ",
    'Bo "B" Reed',
    "Reed, Bo",
    "Ёлка",
    "a\\",
    "two\r\nlines",
    "NA",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    " ",
    "soon",
    "10:30:00",
    "2026-02-30",
    "2026-01-05T24:00",
    "2026-01-05Z",
    "2026-01-05T10:00+18:01",
    "2026/01/05 23:30-03:30",
    "\t2026-01-06T00:30:00.25+02:00\xa0",
    "2099-12-31T23:59:59.999999Z",
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "x",
        "NaN",
        "1d",
        "1,000",
        "0",
        "-0.0",
        "-2",
        "+3",
        "2.0",
        "2.5",
        "1e1",
        ".5",
    ),
    *(
        "7.",
        " 4\xa0",
        "1.005",
        "-1.005",
        "3000000000",
        "9999999999.995",
        "9223372036854775808",
    ),
)
EDGE_CASE_STATUSES = (None, "", "lost", " Complete ", "PROCESSING", "Refunded\t")
EDGE_CASE_CODES = (None, "", "  ", "na", "NA ", " NA", "EURO", "ÄÖ")
EDGE_CASE_BOOLEANS = (None, "", " ", "o", "OFF", " y ", "fal", "1", "maybe")
SKUS = ("A-1", "A-1", "A-1", "a-1", "A-1 ", "B-2", "C-3", "É-4", "\U0001f4e6", "Ａ")
BOUNDARY_PRICES = ("0", "1.24", "1.25", "31.25", "31.26")
CATEGORIES = (None, "", "Tools, Fixings", "Garden", "Garden", "garden")

CSV_HEADERS = (
    "customer_id,email,full_name,signup_date,country_code,is_active",
    ' Full Name\t,"EMAIL","a ""b"",  c",Customer Id',
    "is_active,email",
    "email,Email ",
    'email,"open',
    "",
    None,
)
CSV_LINES = (
    "",
    " ",
    ",",
    '"",x',
    "1,NA",
    "2.5,1e3",
    "TRUE",
    '"a ""b"", c",\\',
    'a"b,c',
    '"a"b,c',
)
EDGE_CASE_JSON_LINES = (
    *(
        "",
        " ",
        "{}",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        '{"order_id": 1,}',
        "{'order_id': 1}",
    ),
    *(
        '{"order_id": 01}',
        '{"total_amount": NaN}',
        '{"status": "cut',
        '{"order_id": 1}]',
    ),
    '{"status": "lost", "status": "placed", "order_id": 2.0, "customer_id": " 3 "}',
    '{"Status": "placed", "nested": {"order_id": 5}, "currency": [1,"a"], "order_ts": 17}',
    '\t{"st\\u0061tus": "caf\\u00e9 \\"}", "total_amount": 1005e-3, "order_id": true} ',
)


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def id(self, max_id):
        return self.mostly(self.randint(1, max_id), (None, 1, -7), 0.15)

    def email(self):
        address = f"user{self.randint(1, 70)}@shop.test"
        return self.mostly(
            address, (*EDGE_CASE_EMAILS, address.upper(), f"\t{address}\xa0"), 0.3
        )

    def time(self):
        return self.mostly(f"2026-01-{self.randint(1, 9):02d}", EDGE_CASE_TIMESTAMPS)

    def customer(self):
        country = self.mostly("DE", EDGE_CASE_CODES)
        active = self.mostly("true", EDGE_CASE_BOOLEANS)
        return (
            self.id(45),
            self.email(),
            self.choice(NAMES),
            self.time(),
            country,
            active,
        )

    def order(self):
        status = self.mostly(self.choice(STATUSES), EDGE_CASE_STATUSES)
        amount = self.mostly("12.50", EDGE_CASE_NUMBERS, 0.4)
        currency = self.mostly("EUR", EDGE_CASE_CODES)
        return self.id(130), self.id(50), self.time(), status, amount, currency

    def item(self):
        sku = self.mostly(self.choice(SKUS), (None, "", " "), 0.1)
        category = self.choice(CATEGORIES)
        quantity = self.mostly("2", EDGE_CASE_NUMBERS, 0.3)
        price = self.mostly("6.25", EDGE_CASE_NUMBERS, 0.3)
        return self.id(140), self.id(4), sku, quantity, price, category

    def feed(self, count, record_factory):
        """Generate shuffled records, some duplicated, with delivery times near two month boundaries."""
        rows = []
        for record_no in range(count):
            month_start = datetime(2026, self.choice((2, 2, 3)), 1)
            hours = self.randint(-8, 8 if month_start.month == 2 else -1) * 6
            delivered_at = month_start + timedelta(
                hours=hours, microseconds=self.mostly(0, (1, 500_000))
            )
            rows += [(record_no, *record_factory(), delivered_at)] * self.mostly(
                1, (2, 3), 0.15
            )
        self.shuffle(rows)
        return rows


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    customers, orders, items = [], [], []
    for row_id in range(1, 31):
        email = f"user{row_id * 7 % 31}@shop.test"
        signup_date = date(2025, rng.randint(1, 4), rng.randint(1, 28))
        optional_fields = rng.choice((None, "DE", "de", "NA")), rng.choice(
            (None, True, False)
        )
        customers.append(
            (row_id, email, rng.choice(NAMES), signup_date, *optional_fields)
        )
    for row_id in range(1, 91):
        if row_id % 5:
            order_ts = datetime(2025, 1, 1) + timedelta(
                days=rng.randint(0, 120), seconds=-60
            )
            customer_id = rng.mostly(rng.randint(1, 25), (1,))
            prices = [rng.mostly("6.25", BOUNDARY_PRICES) for _ in range(6)]
            basket = [
                (rng.choice(SKUS), rng.randint(1, 3), Decimal(price))
                for price in prices
            ]
            del basket[rng.randint(0, 6) :]
        else:
            order_ts += timedelta(seconds=rng.choice((0, 59.9, 300, 300.000001)))
            rng.shuffle(basket)
        items_total = sum(quantity * price for _, quantity, price in basket)
        total_amount = rng.mostly(
            Decimal(items_total), (None, items_total + Decimal("0.01")), 0.3
        )
        status = rng.mostly("shipped", STATUSES, 0.6)
        orders.append(
            (
                row_id,
                customer_id,
                order_ts,
                status,
                total_amount,
                rng.choice((None, "EUR")),
            )
        )
        items += [
            (row_id, n + 1, *line, rng.choice(CATEGORIES))
            for n, line in enumerate(basket)
        ]
    return {
        "stored_customers": customers,
        "stored_orders": orders,
        "stored_order_items": items,
    }


def _generate_raw_lines(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    csv_lines, json_lines = [], []
    for file_id, header in enumerate(CSV_HEADERS * 3):
        lines = [header, *rng.sample(CSV_LINES, rng.randint(1, 5)), "1,2,3,4,5,6,7"]
        csv_lines += [
            (file_id, n, line) for n, line in enumerate(lines, 1) if line is not None
        ]
    for file_id in range(8):
        lines = [
            json.dumps(dict(zip(ORDERS.column_names, rng.order()))) for _ in range(12)
        ]
        lines += EDGE_CASE_JSON_LINES[file_id::5] if file_id < 5 else ()
        rng.shuffle(lines)
        json_lines += [(file_id, n, line) for n, line in enumerate(lines, 1)]
    return {"customer_csv_lines": csv_lines, "order_json_lines": json_lines}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    tickets = [
        (
            rng.id(9),
            rng.email(),
            rng.time(),
            rng.choice(EDGE_CASE_TIMESTAMPS),
            "help",
            rng.choice(NAMES),
        )
        for _ in range(30)
    ]
    return {
        "raw_customers": rng.feed(120, rng.customer),
        "raw_orders": rng.feed(300, rng.order),
        "raw_order_items": rng.feed(600, rng.item),
        **_generate_stored_tables(rng),
        **_generate_raw_lines(rng),
        "support_tickets": [*tickets, tickets[0], (None,) * 6],
    }
