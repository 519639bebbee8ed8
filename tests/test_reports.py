"""Test boundary conditions of reports and monitors against hand-computed results."""

from datetime import date, datetime, timedelta

from cartwarden.queries import analysis, streams
from tests.support import NOON, message, order, tuples, write_shop

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def test_velocity_has_microsecond_precision_and_excludes_same_timestamp(
    spark, tmp_path
):
    ages = {
        "too old": 24 * HOUR + MICROSECOND,
        "a day": 24 * HOUR,
        "over an hour": HOUR + MICROSECOND,
        "an hour": HOUR,
    }
    orders = [
        order(key, created_date=NOON - age, amount=1, status="frauds")
        for key, age in ages.items()
    ]
    shop = write_shop(
        tmp_path, {"stored_orders": [*orders, order("now"), order("twin")]}
    )
    assert tuples(analysis.order_velocity(spark, shop).filter("order_id = 'now'")) == [
        ("now", "U1", 1, 3, 3, 4)
    ]


def test_price_at_exactly_half_or_twice_median_is_not_outlier(spark, tmp_path):
    orders = [
        order(str(n), amount=amount)
        for n, amount in enumerate([49, 50, 100, 150, 200, 201])
    ]
    outliers = analysis.price_outliers(
        spark, write_shop(tmp_path, {"stored_orders": orders})
    )
    assert tuples(outliers, "paid_price", "median_price", "product_orders") == [
        (49, 100, 6),
        (201, 100, 6),
    ]


def test_order_arriving_at_next_day_cutoff_misses_load(spark, tmp_path):
    cutoff = datetime(2025, 3, 2, 3, 55)
    shop = write_shop(
        tmp_path,
        {
            "order_messages": [
                message(1, "a", cutoff - MICROSECOND),
                message(2, "b", cutoff),
            ]
        },
    )
    delay = int((cutoff - NOON).total_seconds())
    assert tuples(analysis.arrival_lateness(spark, shop)) == [
        (date(2025, 3, 2), 2, 0, 1, delay - 1, delay, delay)
    ]


def test_suppressed_alert_does_not_extend_cooldown(spark, tmp_path):
    offsets = [
        timedelta(0),
        HOUR - MICROSECOND,
        HOUR,
        -5 * HOUR,
        2 * HOUR - MICROSECOND,
        2 * HOUR,
    ]
    alerts = [
        message(n, str(n), NOON + offset, user_id=None, country="SG")
        for n, offset in enumerate(offsets)
    ]
    sent_alerts = streams.stream_alert_throttle(
        spark, write_shop(tmp_path, {"order_messages": alerts})
    )
    assert tuples(sent_alerts, "arrival_seq", "held_before") == [(0, 0), (2, 1), (5, 2)]


def test_alert_burst_from_one_user_is_throttled_exactly(spark, tmp_path):
    # The gap shifts the cooldown windows by 30 minutes, so more alerts are suppressed than one throttle pass reads.
    seconds = [0, *range(5400, 40_000)]
    times = [
        NOON + timedelta(seconds=second - (300 if second % 7 == 1 else 0))
        for second in seconds
    ]
    expected = []
    next_allowed_at = NOON
    suppressed_count = 0
    for arrival_seq, received_at in enumerate(times):
        if received_at >= next_allowed_at:
            expected.append((arrival_seq, suppressed_count))
            next_allowed_at = received_at + HOUR
            suppressed_count = 0
        else:
            suppressed_count += 1
    alerts = [
        message(n, str(n), received_at, country="SG")
        for n, received_at in enumerate(times)
    ]
    sent_alerts = streams.stream_alert_throttle(
        spark, write_shop(tmp_path, {"order_messages": alerts}, files_per_table=4)
    )
    assert tuples(sent_alerts, "arrival_seq", "held_before") == expected


def test_session_spans_gap_of_exactly_30_minutes(spark, tmp_path):
    times = [NOON, NOON + HOUR / 2, NOON + HOUR + MICROSECOND]
    checkouts = [
        order(str(n), checkout_seq=n, created_date=ts) for n, ts in enumerate(times)
    ]
    sessions = streams.stream_user_sessions(
        spark, write_shop(tmp_path, {"checkouts": checkouts})
    )
    assert tuples(sessions, "session_start", "checkout_count") == [
        (times[0], 2),
        (times[2], 1),
    ]


def test_review_matches_within_seven_days_after_arrival_inclusive(spark, tmp_path):
    offsets = [-MICROSECOND, timedelta(0), 7 * 24 * HOUR, 7 * 24 * HOUR + MICROSECOND]
    reviews = [
        {"review_id": n, "order_id": "a", "reviewed_at": NOON + offset}
        for n, offset in enumerate(offsets)
    ]
    shop = write_shop(
        tmp_path, {"order_messages": [message(0, "a")], "order_reviews": reviews * 2}
    )
    assert tuples(streams.stream_review_match(spark, shop), "review_id") == [(1,), (2,)]


def test_shared_voucher_links_at_most_five_accounts(spark, tmp_path):
    users = [
        {"user_id": f"{code}{n}"}
        for code, num_accounts in (("five", 5), ("six", 6))
        for n in range(num_accounts)
    ]
    orders = [
        order(user["user_id"], voucher_code=user["user_id"][:-1], **user)
        for user in users
    ]
    orders.append(order("by a stranger", user_id="unknown", voucher_code="five"))
    rings = analysis.fraud_rings(
        spark, write_shop(tmp_path, {"stored_users": users, "stored_orders": orders})
    )
    assert tuples(rings, "user_id", "ring_id", "ring_size") == [
        (f"five{n}", "five0", 5) for n in range(5)
    ]


def test_link_distance_follows_long_chain_of_shared_emails_and_vouchers(
    spark, tmp_path
):
    # The email addresses are synthetic.
    users = [
        {"user_id": f"U{n:03}", "email": f"box{n // 2}+{n}@x.test"} for n in range(301)
    ]
    orders = [
        order(str(n), user_id=f"U{n:03}", voucher_code=f"V{(n + 1) // 2}")
        for n in range(301)
    ]
    reviews = [
        {"review_id": n, "order_id": str(n), "outcome": "fraud"} for n in (0, 300)
    ]
    shop = write_shop(
        tmp_path,
        {"stored_users": users, "stored_orders": orders, "order_reviews": reviews},
    )
    assert tuples(analysis.fraud_link_distance(spark, shop)) == [
        (f"U{n:03}", min(n, 300 - n), "U000" if n <= 150 else "U300")
        for n in range(301)
    ]
