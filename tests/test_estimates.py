"""Test that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import lit, pmod, xxhash64

from cartwarden.operators.bloom import BloomTable
from cartwarden.queries import analysis
from cartwarden.reports import sketches
from cartwarden.reports.reviews import sample_unreviewed_orders
from cartwarden.sources.shop import ShopData
from tests.support import fetch_rows, tuples


def test_distinct_user_estimates_are_within_five_percent(spark, any_shop):
    active_users = defaultdict(set)
    fraud_users = defaultdict(set)
    for day, user, status in fetch_rows(
        any_shop, "SELECT created_date::DATE, user_id, status FROM stored_orders"
    ):
        if day is not None and user is not None:
            active_users[day].add(user)
            fraud_users[day] |= {user} if status == "frauds" else set()

    estimates = analysis.approx_fraud_users(spark, any_shop).collect()
    assert sorted(row.order_day for row in estimates) == sorted(active_users)
    for day, *estimated_counts in estimates:
        fraud_users_7d = set().union(
            *(fraud_users[day - timedelta(days=days_ago)] for days_ago in range(7))
        )
        for estimate, users in zip(
            estimated_counts, (active_users[day], fraud_users[day], fraud_users_7d)
        ):
            assert abs(estimate - len(users)) <= (
                max(2, 0.05 * len(users)) if users else 0
            )


def test_distinct_user_estimate_stays_accurate_at_high_cardinality(spark):
    orders = spark.range(600_000).selectExpr(
        "string(id % 250000) AS user_id",
        "'frauds' AS status",
        "TIMESTAMP_NTZ '2025-01-01' AS created_date",
    )
    estimate = sketches.estimate_distinct_users(
        sketches.build_daily_user_sketches(orders)
    ).first()
    assert abs(estimate.fraud_users_7d - 250_000) <= 0.05 * 250_000


def test_amount_quantiles_are_within_rank_error_bound(spark, any_shop):
    groups = fetch_rows(
        any_shop,
        """SELECT (category, hour(o.created_date) < 4), list(amount ORDER BY amount)
           FROM stored_orders o LEFT JOIN stored_products USING (product_id)
           WHERE amount IS NOT NULL AND o.created_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = analysis.approx_amount_quantiles(spark, any_shop).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = dict(groups)[row.category, row.is_night]
        assert row.order_count == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lowest_rank = bisect_left(amounts, estimate) + 1
            highest_rank = bisect_right(amounts, estimate)
            assert lowest_rank <= highest_rank
            assert (
                lowest_rank - tolerance
                <= quantile * len(amounts)
                <= highest_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, any_shop):
    frauds = fetch_rows(
        any_shop,
        "SELECT user_id, product_id, voucher_code FROM stored_orders WHERE status = 'frauds'",
    )
    exact_counts = Counter(
        key
        for row in frauds
        for key in zip(("user", "product", "voucher"), row)
        if key[1]
    )

    heavy_hitters = analysis.approx_fraud_heavy_hitters(spark, any_shop).collect()
    estimated_counts = {(kind, key): count for kind, key, count in heavy_hitters}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(frauds)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.001 * len(frauds)
        assert estimate > 0 and abs(estimate - exact_counts[key]) <= 0.001 * len(frauds)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END AS user_id"
    other_exprs = (
        "'' AS product_id",
        "string(NULL) AS voucher_code",
        "'frauds' AS status",
    )
    orders = spark.range(500_000).selectExpr(user_expr, *other_exprs)
    [(kind, key, estimate)] = tuples(sketches.find_heavy_hitters(orders))
    assert (kind, key) == ("user", "heavy") and abs(estimate - 1000) <= 500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, any_shop):
    stored_ids = {
        order_id
        for (order_id,) in fetch_rows(any_shop, "SELECT order_id FROM stored_orders")
    }
    results = tuples(analysis.known_order_filter(spark, any_shop))
    assert [row[:2] for row in results] == fetch_rows(
        any_shop, "SELECT checkout_seq, order_id FROM checkouts ORDER BY 1"
    )

    distinct_results = {
        (order_id, maybe_stored) for _, order_id, maybe_stored in results
    }
    assert len(distinct_results) == len(dict(distinct_results))
    assert all(
        maybe_stored
        for order_id, maybe_stored in distinct_results
        if order_id in stored_ids
    )
    assert (None, True) not in distinct_results
    false_positive_flags = [
        maybe_stored
        for order_id, maybe_stored in distinct_results
        if order_id not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_saved_bloom_filter_is_reusable_and_much_smaller_than_source_ids(
    spark, tmp_path
):
    ids = spark.range(200_000).select(
        pmod(xxhash64("id"), lit(10**11)).cast("string").alias("order_id")
    )
    ids.write.parquet(str(tmp_path / "ids"))
    BloomTable.build(ids, "order_id", str(tmp_path / "filter"))

    def get_size_bytes(directory: Path) -> int:
        return sum(file.stat().st_size for file in directory.rglob("*.parquet"))

    assert (
        0 < get_size_bytes(tmp_path / "filter") < get_size_bytes(tmp_path / "ids") / 4
    )
    assert (
        BloomTable(spark, str(tmp_path / "filter"))
        .probe(ids, "order_id", "known")
        .filter("NOT known")
        .isEmpty()
    )


def test_review_sample_covers_all_strata_without_time_of_day_bias(spark, any_shop):
    strata = dict(
        fetch_rows(
            any_shop,
            """SELECT (created_date::DATE, status), list(order_id ORDER BY created_date, order_id)
               FROM stored_orders ANTI JOIN order_reviews USING (order_id)
               WHERE created_date IS NOT NULL AND status IN ('frauds', 'genuine') GROUP BY ALL""",
        )
    )
    sample = analysis.review_sample(spark, any_shop).collect()
    assert len({row.order_id for row in sample}) == len(sample)
    sample_counts = Counter((row.order_day, row.status) for row in sample)
    assert sample_counts == {
        stratum: min(20, len(ids)) for stratum, ids in strata.items()
    }

    total_rank_deviation = 0
    for row in sample:
        ids = strata[row.order_day, row.status]
        assert (row.stratum_size, row.weight) == (
            len(ids),
            len(ids) / min(20, len(ids)),
        )
        total_rank_deviation += (ids.index(row.order_id) + 0.5) / len(ids) - 0.5
    assert abs(total_rank_deviation) <= 1.5 * math.sqrt(len(sample))


def test_review_sample_is_independent_of_row_order(spark, sample_shop):
    shop = ShopData(spark, sample_shop)
    shuffled = shop.orders().repartition(5).sortWithinPartitions("amount")
    assert tuples(sample_unreviewed_orders(shuffled, shop.reviews())) == tuples(
        sample_unreviewed_orders(shop.orders(), shop.reviews())
    )
