"""Verify reports against hand-calculated results on a small dataset. All users and addresses are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from cartwarden.queries import analysis, operations
from tests.support import NOON, message, order, tuples, write_shop

MONDAY = date(2025, 1, 6)
NEXT_MONDAY = date(2025, 1, 13)
MILLION = 1_000_000

# Order a is exactly at both night thresholds (quantity and amount); order b pushes the night's totals just over them.
ORDERS = [
    ("a", "U1", "P1", "2025-01-06 00:00:00", 100, 100 * MILLION, None, "ID", "genuine"),
    ("b", "U1", "P1", "2025-01-06 03:59:59.999999", 1, 1, "V1", "ID", "frauds"),
    ("c", "U1", "P2", "2025-01-06 04:00:00", 101, 5 * MILLION, "V1", "SG", "frauds"),
    ("d", "U1", "P2", "2025-01-06 04:00:00", 1, 10, "", "SG", None),
    ("e", "U1", "P2", "2025-01-12 23:59:59", 1, None, None, None, "frauds"),
    ("f", "U2", "P1", "2025-01-13 00:00:00", 101, 20, "V1", "SG", "frauds"),
    ("g", "U2", "P9", "2025-01-12 01:00:00", 1, 300, "v1", "ID", "Frauds"),
    ("h", None, "P1", None, 1, 4000, None, "ID", "frauds"),
]
REVIEWS = [
    ("a", "fraud", None),
    ("a", "legit", NOON),
    ("b", "fraud", NOON),
    ("b", "legit", NOON),
    ("c", "fraud", NOON),
    ("c", "unsure", NOON + timedelta(days=1)),
    ("d", "Fraud", NOON),
    ("f", "fraud", NOON),
    ("g", "fraud", NOON),
    ("unknown", "fraud", NOON),
]


def make_stored_order(
    order_id: str, user_id: str, product_id: str, iso_timestamp: str | None, *values
) -> dict:
    fields = dict(
        zip(("quantity", "amount", "voucher_code", "country", "status"), values)
    )
    created_date = iso_timestamp and datetime.fromisoformat(iso_timestamp)
    return order(
        order_id,
        user_id=user_id,
        product_id=product_id,
        created_date=created_date,
        **fields,
    )


def make_product_feed_row(
    feed_seq: int, batch_id: int, product_id: str, price: str
) -> dict:
    fields = {
        "product_id": product_id,
        "product_name": "kite",
        "category": "toys",
        "price": price,
    }
    return {
        "feed_seq": feed_seq,
        "batch_id": batch_id,
        "loaded_at": NOON + timedelta(hours=batch_id),
        **fields,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    next_day = datetime(2025, 3, 2)
    tables = {
        "stored_users": [
            {"user_id": "U1", "created_date": datetime(2025, 1, 5, 23, 59)},
            {"user_id": "U2", "created_date": datetime(2025, 1, 13, 12)},
            {"user_id": "U3"},
        ],
        "stored_products": [
            {
                "product_id": "P1",
                "product_name": "kite",
                "category": "toys",
                "price": 5,
            },
            {"product_id": "P2", "product_name": "top", "category": "toys"},
        ],
        "stored_vouchers": [
            {
                "voucher_code": "V1",
                "discount_type": "PERCENT",
                "discount_value": 5,
                "valid_until": MONDAY,
            },
            {
                "voucher_code": "V2",
                "discount_type": "FIXED",
                "discount_value": 500,
                "valid_until": NOON.date(),
            },
        ],
        "stored_orders": [make_stored_order(*row) for row in ORDERS],
        "order_reviews": [
            {
                "review_id": n,
                "order_id": order_id,
                "outcome": outcome,
                "reviewed_at": reviewed_at,
            }
            for n, (order_id, outcome, reviewed_at) in enumerate(REVIEWS)
        ],
        "product_feed": [
            *(
                make_product_feed_row(1, 1, "P3", "7"),
                make_product_feed_row(2, 1, "P4", "2147483648"),
            ),
            *(
                make_product_feed_row(3, 2, "P3", "8"),
                make_product_feed_row(3, 2, "P3", "8"),
                make_product_feed_row(4, 2, "P1", " +5 "),
                make_product_feed_row(5, 2, "P3", "9"),
            ),
            *(
                make_product_feed_row(6, 3, "P1", "6"),
                make_product_feed_row(7, 3, "P3", "8"),
            ),
        ],
        "order_messages": [
            message(1, "x", quantity="1"),
            message(2, "x", next_day - timedelta(microseconds=1), amount="Rp.1,500"),
            message(
                3,
                "x",
                next_day,
                amount=1500,
                created_date="2025-03-01 12:00:00.9+07:00",
            ),
            message(4, "x", next_day, amount=7, country=None),
            message(5, "h", next_day, amount=4000),
        ],
        "checkouts": [
            order(str(n), checkout_seq=n, **{"base_price": 199, **overrides})
            for n, overrides in enumerate(
                [
                    {"voucher_code": "V2"},
                    {"voucher_code": "V2", "created_date": next_day, "quantity": 10},
                    {"voucher_code": "V1", "user_id": "u1"},
                    {"voucher_code": " "},
                    {"voucher_code": "", "base_price": None, "product_id": None},
                ]
            )
        ],
    }
    return write_shop(tmp_path_factory.mktemp("worked"), tables)


def test_fraud_spike_requires_14_days_of_history_5_cases_and_over_3x_mean(
    spark, tmp_path
):
    fraud_counts = {"early": {13: 9}, "few": {14: 4}, "thrice": {0: 20, 13: 8, 14: 6}}
    fraud_counts |= {"more": {0: 27, 14: 6}, "new": {0: 99, 15: 5}}
    orders = [
        order(
            f"{product_id}-{day}-{n}",
            product_id=product_id,
            created_date=NOON + timedelta(days=day),
            status="frauds",
        )
        for product_id, daily_counts in fraud_counts.items()
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    assert tuples(
        analysis.fraud_spikes(spark, write_shop(tmp_path, {"stored_orders": orders}))
    ) == [
        ("more", date(2025, 3, 15), 6, 27 / 14, 27),
        ("new", date(2025, 3, 16), 5, 0, 0),
    ]


def test_rolling_trend_window_spans_seven_calendar_days(spark, shop):
    trend = {
        (country, day.day): metrics
        for country, day, *metrics in tuples(analysis.fraud_rolling_trend(spark, shop))
    }
    assert len(trend) == 3 * 8
    assert trend["SG", 12] == [0, 0, 1, 0.5, 5 * MILLION]
    assert trend["SG", 13] == [1, 1, 1, 1.0, 5 * MILLION + 20]
    assert trend["ID", 13] == [0, 0, 0, 0.0, 1]
    assert (trend[None, 11], trend[None, 12]) == ([0, 0, 0, None, 0], [1, 1, 1, 1.0, 0])


def test_fraud_cube_distinguishes_null_values_from_subtotals(spark, shop):
    cube = {row[:4]: row[4:] for row in tuples(analysis.fraud_cube(spark, shop))}
    assert cube[7, None, None, None] == (8, 5, 2, 5 * MILLION + 4021)
    assert cube[3, None, None, None] == (1, 1, 0, 4000)
    assert cube[5, None, None, None] == (1, 0, 0, 0)
    assert cube[6, None, None, None] == (1, 1, 1, 0)
    assert cube[0, date(2025, 1, 1), "toys", "SG"] == (3, 2, 2, 5 * MILLION + 20)


def test_top_fraud_products_week_starts_monday_at_midnight(spark, shop):
    assert tuples(analysis.top_fraud_products(spark, shop)) == [
        (MONDAY, "toys", 1, "P2", "top", 2, 5 * MILLION),
        (MONDAY, "toys", 2, "P1", "kite", 1, 1),
        (NEXT_MONDAY, "toys", 1, "P1", "kite", 1, 20),
    ]


def test_risk_profile_ends_streak_on_null_status_and_breaks_country_ties_alphabetically(
    spark, shop
):
    u1_first_fraud_at, u1_last_fraud_at, u2_fraud_at = (
        datetime.fromisoformat(ORDERS[n][3]) for n in (1, 4, 5)
    )
    assert tuples(analysis.user_risk_profile(spark, shop)) == [
        ("U1", 5, 3, 5 * MILLION + 1, u1_first_fraud_at, u1_last_fraud_at, 2, "ID", 2),
        ("U2", 2, 1, 20, u2_fraud_at, u2_fraud_at, 2, "ID", 1),
        ("U3", 0, 0, 0, None, None, 0, None, 0),
    ]


def test_account_age_ignores_time_of_day(spark, shop):
    assert tuples(analysis.account_age_fraud(spark, shop)) == [
        (date(2024, 12, 30), 0, 4, 1, 2, 1, 0.5),
        (date(2024, 12, 30), 1, 1, 1, 1, 1, 1.0),
        (NEXT_MONDAY, -1, 1, 1, 0, 0, 0.0),
        (NEXT_MONDAY, 0, 1, 1, 1, 1, 1.0),
    ]


def test_voucher_expiry_date_is_inclusive_and_small_order_threshold_is_exclusive(
    spark, shop
):
    assert tuples(analysis.voucher_usage(spark, shop)) == [
        ("V1", True, "PERCENT", 3, 2, 1, 2, 1, 3, 5 * MILLION + 21),
        ("V2", True, "FIXED", 0, 0, 0, 0, 0, 0, 0),
        ("v1", False, None, 1, 1, 0, 1, 0, 0, 300),
    ]


def test_risk_propagation_runs_exactly_ten_iterations(spark, shop):
    u1_risk, u2_risk = 0.6, 0.5
    for _ in range(10):
        shared_voucher_risk = (u1_risk + u2_risk) / 2
        u1_risk = 0.3 + shared_voucher_risk / 2
        u2_risk = 0.25 + (shared_voucher_risk + u2_risk) / 4
    expected = [
        ("U1", 0.6, approx(u1_risk, abs=1e-14)),
        ("U2", 0.5, approx(u2_risk, abs=1e-14)),
    ]
    assert tuples(analysis.voucher_risk_spread(spark, shop)) == expected


def test_split_night_orders_window_ends_before_4am(spark, shop):
    night_totals = tuples(analysis.split_night_orders(spark, shop))
    assert night_totals == [("U1", MONDAY, 2, 101, 100 * MILLION + 1, 100 * MILLION)]


def test_threshold_sweep_uses_strict_inequalities(spark, tmp_path):
    three_am = NOON.replace(hour=3)
    four_am = NOON.replace(hour=4)
    orders = [order("a", created_date=three_am, quantity=125, amount=1)]
    orders += [
        order("b", created_date=four_am, amount=200 * MILLION),
        order("c", voucher_code=" ", amount=5 * MILLION),
    ]
    rows = tuples(
        analysis.threshold_sweep(spark, write_shop(tmp_path, {"stored_orders": orders}))
    )
    sweep = {
        (end_hour, quantity, amount // MILLION, small_amount // MILLION): metrics
        for end_hour, quantity, amount, small_amount, *metrics in rows
    }
    assert len(sweep) == 81 and sweep[4, 100, 100, 5] == [1, 1, 0, 0]
    assert sweep[3, 50, 50, 1] == sweep[6, 125, 200, 5] == [0, 0, 0, 1]
    assert sweep[6, 125, 100, 10] == [2, 205 * MILLION, 2, 1]


def test_rule_precision_uses_latest_conclusive_review_per_order(spark, shop):
    assert tuples(analysis.rule_precision(spark, shop)) == [
        ("any_rule", 3, 1, 0, 1, 0.75, 1.0),
        ("foreign_location", 2, 0, 1, 0, 1.0, 2 / 3),
        ("night_amount", 0, 0, 3, 0, None, 0.0),
        ("night_quantity", 1, 0, 2, 0, 1.0, 1 / 3),
        ("voucher_abuse", 2, 1, 1, 1, 2 / 3, 2 / 3),
    ]


def test_fraud_pattern_requires_two_confirmed_frauds(spark, shop):
    patterns = {
        pattern: metrics
        for pattern, *metrics in tuples(analysis.fraud_patterns(spark, shop))
    }
    # The 15 non-empty subsets of the attributes shared by orders c and f, plus two more from f and g.
    assert len(patterns) == 17
    assert patterns["bulk & category=toys & country=SG & voucher"] == [
        2,
        2,
        approx(5 / 3),
    ]
    assert patterns["voucher"] == [3, 4, approx(5 / 4)]
    assert patterns["night"] == [2, 4, approx(5 / 6)]


def test_rejected_batch_does_not_block_later_inserts_of_its_keys(spark, shop):
    assert tuples(operations.ingest_report(spark, shop)) == [
        ("products", 1, "rejected", 2, 0, 1, 0, 0),
        ("products", 2, "committed", 3, 1, 0, 1, 2),
        ("products", 3, "committed", 2, 0, 0, 0, 2),
    ]


def test_ignored_updates_include_only_rows_that_differ_from_first_write(spark, shop):
    assert tuples(operations.ignored_updates(spark, shop)) == [
        ("products", 5, 2, "P3", "price"),
        ("products", 6, 3, "P1", "price"),
    ]


def test_reverting_to_earlier_price_creates_new_version(spark, shop):
    batch_2_time = NOON + timedelta(hours=2)
    batch_3_time = NOON + timedelta(hours=3)
    assert tuples(
        operations.product_history(spark, shop).drop("product_name", "category")
    ) == [
        ("P1", 1, 5, None, batch_3_time, False),
        ("P1", 2, 6, batch_3_time, None, True),
        ("P2", 1, None, None, None, True),
        ("P3", 1, 8, batch_2_time, batch_2_time, False),
        ("P3", 2, 9, batch_2_time, batch_3_time, False),
        ("P3", 3, 8, batch_3_time, None, True),
    ]


def test_reconciliation_classifies_each_message_once_by_arrival_date(spark, shop):
    assert tuples(analysis.message_reconciliation(spark, shop)) == [
        (date(2025, 3, 1), 2, 1, 0, 0, 1, 1500),
        (date(2025, 3, 2), 3, 0, 1, 2, 0, 0),
    ]


def test_order_id_collisions_ignore_formatting_differences(spark, shop):
    assert tuples(analysis.order_id_collisions(spark, shop)) == [
        (4, "x", 2, 7, "amount, country"),
        (5, "h", None, 4000, "user_id, created_date"),
    ]


def test_promised_discount_is_rounded_down_and_capped_at_price(spark, shop):
    assert tuples(analysis.voucher_discount_gap(spark, shop)) == [
        ("V1", "PERCENT", 5, 1, 20, 9, 11),
        ("V2", "FIXED", 500, 2, 20 + 199, 199 + 500, -480),
    ]


def test_withheld_checkout_reports_first_matching_reason(spark, shop):
    assert tuples(
        operations.withheld_checkouts(spark, shop),
        "checkout_seq",
        "amount",
        "withheld_reason",
    ) == [
        (1, 1791, "inactive_voucher"),
        (2, 179, "unknown_user"),
        (3, 179, "unknown_voucher"),
        (4, None, "missing_base_price"),
    ]
