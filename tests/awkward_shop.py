"""Edge-case shop dataset: boundary values, ties, nulls, duplicates, and skewed keys holding a third of the rows.

All names, addresses and corrupted messages are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from cartwarden.schemas import ORDER_COLUMNS

_USERS = [f"U{number}" for number in range(1, 60)] + [
    "",
    " U1",
    "u1",
    "Ü",
    "\U0001f600",
    "\uffee",
    "U" * 51,
]
_PRODUCTS = [f"P{number}" for number in range(1, 25)] + ["", "p1", "P" * 51]
_VOUCHERS = [f"V{number}" for number in range(1, 150)] + ["", " ", "v1"]
_COUNTRIES = ["ID"] * 14 + [
    "SG",
    "US",
    "MY",
    "id",
    "ID ",
    "",
    None,
    "\U0001f600",
    "\uffee",
    'a"b\\c',
]
_QUANTITIES = [1, 1, 1, 2, 3, 50, 51, 60, 100, 101, 125, 126, 0, -3, None]
_AMOUNTS = [
    0,
    -7,
    None,
    999_999,
    1_000_000,
    4_999_999,
    5_000_000,
    50_000_001,
    100_000_000,
    100_000_001,
    2**31 - 1,
]
_TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=3),
    timedelta(hours=3, minutes=5),
    timedelta(hours=3, minutes=55),
    timedelta(hours=4, microseconds=-1),
    timedelta(hours=4),
    timedelta(days=1, microseconds=-1),
]
_VALID_TIMESTAMP_STRINGS = [
    None,
    "2025-03-02",
    "2025-03-09 02:30:00",
    "2025-03-03T01:00:00+07:00",
    "2025-03-03T23:00:00-00:30",
    "2025-03-20T23:59:59.999999Z",
]
_INVALID_TIMESTAMP_STRINGS = [
    "",
    "2025",
    "2025-02-30",
    "2025-03-01T24:00:00",
    "2025-03-01Z",
    " 2025-03-01",
    "2025-03-01\n",
]
_VALID_NUMBER_STRINGS = [None, "5", " -12 ", "+7", "007", "2147483647", "-2147483648"]
_INVALID_NUMBER_STRINGS = [
    "",
    "12.7",
    "-12.7",
    "2.5e4",
    "1e-3",
    "Rp.1,500",
    str(2**31),
    str(2**63),
    "1e30",
    "5\n",
]


class _EdgeCaseGenerator(random.Random):
    def key(self, keys: list[str], *unmatched_keys: str | None) -> str | None:
        return (
            keys[0] if self.random() < 1 / 3 else self.choice([*keys, *unmatched_keys])
        )

    def time(self, first_day: datetime, days: int) -> datetime | None:
        if self.random() < 0.04:
            return None
        time_of_day = (
            self.choice(_TIMES_OF_DAY)
            if self.random() < 0.6
            else timedelta(seconds=self.randrange(86_400))
        )
        return first_day + timedelta(days=self.randrange(days)) + time_of_day

    def order(self, order_id: str | None, first_day: datetime, days: int) -> dict:
        return {
            "order_id": order_id,
            "user_id": self.key(_USERS, None, "U100", "U101"),
            "product_id": self.key(_PRODUCTS, None, "P100", "P101", "P102"),
            "quantity": self.choice(_QUANTITIES),
            "amount": (
                self.choice(_AMOUNTS)
                if self.random() < 0.5
                else self.randrange(100_000, 400_000)
            ),
            "voucher_code": (
                self.key(_VOUCHERS, "V200", "V201") if self.random() < 0.3 else None
            ),
            "country": self.choice(_COUNTRIES),
            "created_date": self.time(first_day, days),
        }

    def email(self) -> str | None:
        edge_cases = [
            None,
            "",
            "@",
            "nobody",
            "a@b@c",
            "É@x.test",
            "é@x.test",
            "a@x+y.test",
            "a@x+z.test",
            "\tbox1@x.test",
        ]
        mailbox_id = self.choice([1, self.randrange(60)])
        typical_emails = [
            f"box{mailbox_id}@x.test",
            f" BOX{mailbox_id}+a+b@X.test ",
            f"own{self.random()}@x.test",
        ]
        return self.choice([*typical_emails, self.choice(edge_cases)])

    def text(self, max_length: int, too_long: bool = False) -> str | None:
        return (
            "é" * (max_length + 1)
            if too_long
            else self.choice([None, "", "a", "a ", "A", "\U0001f600" * max_length])
        )

    def feed(
        self,
        key_col: str,
        keys: list[str],
        max_lengths: dict[str, int],
        numeric_col: str | None,
        timestamp_col: str,
    ) -> list[dict]:
        rows = []
        for feed_seq in range(1, 240, 2):
            batch_id = 0 if feed_seq % 3 == 0 else self.randrange(1, 30)
            invalid_col = (
                self.choice([key_col, *max_lengths, numeric_col, timestamp_col])
                if batch_id and self.random() < 0.25
                else None
            )
            row = {
                "feed_seq": feed_seq,
                "batch_id": batch_id,
                "loaded_at": datetime(2025, 3, 1 + batch_id % 10, 3),
            }
            row[key_col] = (
                self.choice([None, "k" * 51])
                if invalid_col == key_col
                else self.choice([*keys, f"new{feed_seq}"])
            )
            row |= {
                name: self.text(max_length, invalid_col == name)
                for name, max_length in max_lengths.items()
            }
            row[timestamp_col] = self.choice(
                _INVALID_TIMESTAMP_STRINGS
                if invalid_col == timestamp_col
                else _VALID_TIMESTAMP_STRINGS
            )
            if numeric_col:
                row[numeric_col] = self.choice(
                    _INVALID_NUMBER_STRINGS
                    if invalid_col == numeric_col
                    else _VALID_NUMBER_STRINGS
                )
            rows += [row] * self.choice([1, 1, 1, 3])
        return rows

    def message_text(self, order: dict) -> str | None:
        fields = dict(order)
        if order["created_date"]:
            iso_timestamp = order["created_date"].isoformat(self.choice("T "))
            fields["created_date"] = iso_timestamp + self.choice(
                ["", "", "Z", "-11:00"]
            )
        if order["amount"] and self.random() < 0.2:
            fields["amount"] = f"Rp. {order['amount']:,}"
        if self.random() < 0.1:
            corrupt_values = [
                None,
                True,
                12.5,
                17,
                "5",
                "Rp 5",
                "x" * 51,
                [],
                {"a": 1},
                "1969-12-31 23:59:59.5",
                "2025-02-30",
            ]
            fields[self.choice(ORDER_COLUMNS)] = self.choice(corrupt_values)
        if self.random() < 0.03:
            del fields[self.choice(ORDER_COLUMNS)]
        payload = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, sort_keys=self.random() < 0.2
        )
        return (
            self.choice([None, "", payload[:-1], payload + "}", f"[{payload}]"])
            if self.random() < 0.04
            else payload
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    february = datetime(2025, 2, 9)
    march = datetime(2025, 3, 1)

    orders = [generator.order(str(number), february, 22) for number in range(1200)]
    for row in orders:
        row["status"] = generator.choice(
            ["frauds"] * 6 + ["genuine"] * 6 + ["FRAUDS", None, "s" * 21]
        )
    attack_overrides = {
        "product_id": "P2",
        "created_date": datetime(2025, 2, 26, 9),
        "status": "frauds",
    }
    orders += [
        generator.order(f"attack{number}", february, 1) | attack_overrides
        for number in range(9)
    ]

    incoming_orders = [
        generator.order(str(number), march, 10) for number in range(1180, 1500)
    ]
    resent_order = generator.order("resent", march, 1) | {
        "quantity": 1,
        "amount": 5,
        "country": "SG",
        "created_date": march,
    }
    messages = []
    for position in range(1000):
        order = (
            resent_order
            if generator.random() < 1 / 3
            else generator.choice([*incoming_orders, *orders[:10]])
        )
        if generator.random() < 0.1:
            order = generator.order(order["order_id"], march, 10)
        minutes = 5 * (3 * position + generator.randrange(-20, 20))
        received_at = march + timedelta(
            minutes=minutes, microseconds=generator.randrange(2)
        )
        value = generator.message_text(order)
        messages.append(
            {
                "arrival_seq": 7 * position - 20,
                "received_at": received_at,
                "value": value,
            }
        )

    reviews = []
    for review_id in range(900):
        row = {
            "review_id": review_id,
            "order_id": generator.choice(
                ["resent", *[str(generator.randrange(1550))] * 20]
            ),
            "outcome": generator.choice(
                [
                    "fraud",
                    "legit",
                    "legit",
                    "legit",
                    "legit",
                    "legit",
                    "unsure",
                    "Fraud",
                    None,
                ]
            ),
            "reviewed_at": generator.time(march, 15),
        }
        reviews += [row] * generator.choice([1, 1, 2])

    tables = {
        "stored_users": [
            {
                "user_id": key,
                "name": generator.text(100, key == "U9"),
                "email": generator.email(),
                "created_date": generator.time(february, 22),
            }
            for key in _USERS
        ],
        "stored_products": [
            {
                "product_id": key,
                "product_name": generator.text(100),
                "category": generator.text(50),
                "price": generator.choice([None, 0, 150_000, 300_000]),
                "created_date": generator.time(february, 22),
            }
            for key in _PRODUCTS
        ],
        "stored_vouchers": [
            {
                "voucher_code": key,
                "voucher_name": generator.text(100),
                "discount_type": generator.text(20, key == "V9"),
                "discount_value": generator.choice([None, 10]),
                "valid_until": generator.choice(
                    [
                        None,
                        *(
                            date(2025, *month_day)
                            for month_day in ((2, 20), (2, 28), (3, 1), (3, 5))
                        ),
                    ]
                ),
                "created_date": generator.time(february, 7),
            }
            for key in _VOUCHERS
        ],
        "stored_orders": orders,
        "user_feed": generator.feed(
            "user_id",
            ["U1", "U100", "U101"],
            {"name": 100, "email": 100},
            None,
            "created_date",
        ),
        "product_feed": generator.feed(
            "product_id",
            ["P1", "P100", "P101"],
            {"product_name": 100, "category": 50},
            "price",
            "created_date",
        ),
        "voucher_feed": generator.feed(
            "voucher_code",
            ["V1", "V200"],
            {"voucher_name": 100, "discount_type": 20},
            "discount_value",
            "valid_until",
        ),
        "checkouts": [
            generator.order(
                generator.choice([None, *[str(generator.randrange(1000, 2000))] * 20]),
                march,
                10,
            )
            | {"checkout_seq": 3 * position, "base_price": generator.choice(_AMOUNTS)}
            for position in range(900)
        ],
        "order_messages": messages,
        "order_reviews": reviews,
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
