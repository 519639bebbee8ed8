"""Evaluate the ML jobs on held-out data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import hour, lit

from cartwarden.learning.anomalies import compute_anomaly_scores
from cartwarden.learning.classifier import compute_roc_auc, score_later_orders
from cartwarden.learning.forecast import forecast_cases
from cartwarden.learning.rule_mining import suggest_rules
from cartwarden.learning.segments import SHARE_COLUMNS, segment_buyers
from cartwarden.queries import learned, load_sql_definition, streams
from cartwarden.schemas import ORDERS, PRODUCTS, REVIEW_DDL, USERS
from cartwarden.sources.shop import ShopData
from tests.support import NOON, fetch_rows, make_df, order, tuples

FIRST_SCORED_DAY = date(2025, 2, 12)
FIRST_FORECAST_DAY = date(2025, 2, 22)


def roc_area(scores: list, labels: list[bool]) -> float:
    ranks = pd.Series(scores, dtype=float).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_outperforms_rules(labeled_rows: list[tuple[float, bool, bool]]) -> None:
    """Assert that the model's ROC AUC exceeds the rule baseline by at least 0.05.

    Rows are (score, flagged by the rules, confirmed). The check is skipped if either class has too few labels.
    """
    label_counts = Counter(confirmed for _, _, confirmed in labeled_rows)
    if min(label_counts[True], label_counts[False]) >= 100:
        scores, flags, confirmed = map(list, zip(*labeled_rows))
        assert roc_area(scores, confirmed) >= roc_area(flags, confirmed) + 0.05


def fetch_scoring_period_orders(shop: str) -> list[tuple]:
    return fetch_rows(
        shop,
        f"""SELECT order_id, verdict = 'frauds', confirmed
            FROM ({load_sql_definition("shared/judged_orders")})
            LEFT JOIN ({load_sql_definition("shared/labels")}) USING (order_id)
            WHERE created_date >= '{FIRST_SCORED_DAY}' ORDER BY order_id""",
    )


def test_classifier_covers_scoring_period_and_outperforms_rules(spark, any_shop):
    scores = tuples(learned.fraud_classifier(spark, any_shop))
    orders = fetch_scoring_period_orders(any_shop)
    assert [order_id for order_id, _ in scores] == [
        order_id for order_id, _, _ in orders
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert_outperforms_rules(
        [
            (score, *row[1:])
            for (_, score), row in zip(scores, orders)
            if row[2] is not None
        ]
    )


def test_classifier_reports_roc_auc_and_has_no_label_leakage(
    spark, sample_shop, tmp_path
):
    shop = ShopData(spark, sample_shop)
    master_tables = shop.users(), shop.products()
    _, scores, metrics = score_later_orders(
        shop.orders(), *master_tables, shop.reviews(), FIRST_SCORED_DAY, str(tmp_path)
    )

    scored = zip(tuples(scores), fetch_scoring_period_orders(sample_shop))
    labeled_rows = [
        (score, flagged, label)
        for (_, score), (_, flagged, label) in scored
        if label is not None
    ]
    model_scores, rule_flags, confirmed = map(list, zip(*labeled_rows))
    expected = {
        "model": roc_area(model_scores, confirmed),
        "rules": roc_area(rule_flags, confirmed),
    }
    assert dict(tuples(metrics, "scorer", "roc_area")) == pytest.approx(expected)

    training_reviews = shop.reviews().join(scores, "order_id", "left_anti")
    orders = shop.orders().withColumn("status", lit("genuine")).repartition(3, "amount")
    masked_result = score_later_orders(
        orders, *master_tables, training_reviews, FIRST_SCORED_DAY, f"{tmp_path}/blind"
    )
    assert tuples(masked_result.scores) == tuples(scores)


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        ("a", 0.9, True),
        ("a", 0.5, True),
        ("a", 0.5, False),
        ("a", 0.1, False),
        ("b", 0.5, True),
    ]
    labeled_df = spark.createDataFrame(
        rows, "scorer string, score double, confirmed boolean"
    )
    assert tuples(compute_roc_auc(labeled_df)) == [
        ("a", 2, 2, 0.875),
        ("b", 1, 0, None),
    ]


def test_streaming_model_scores_every_delivery_and_outperforms_rules(spark, any_shop):
    deliveries = fetch_rows(
        any_shop,
        f"""SELECT arrival_seq, order_id, status,
                (user_id, product_id, quantity, amount, voucher_code, country, created_date),
                CASE WHEN order_id NOT IN (SELECT order_id FROM stored_orders)
                    AND arrival_seq = min(arrival_seq) OVER (PARTITION BY order_id) THEN confirmed END
            FROM ({load_sql_definition("shared/deliveries")}) LEFT JOIN ({load_sql_definition("shared/labels")}) USING (order_id)
            ORDER BY arrival_seq""",
    )
    scored = tuples(streams.stream_model_score(spark, any_shop))
    assert [row[:3] for row in scored] == [row[:3] for row in deliveries]

    score_by_fields, labeled_rows = {}, []
    for (*_, score), (_, _, status, fields, confirmed) in zip(scored, deliveries):
        assert 0 <= score <= 1 and score_by_fields.setdefault(fields, score) == score
        labeled_rows += (
            [] if confirmed is None else [(score, status == "frauds", confirmed)]
        )
    assert_outperforms_rules(labeled_rows)


def test_segments_explain_variance_between_buyers(spark, any_shop):
    expected = fetch_rows(
        any_shop,
        """SELECT user_id, count(*),
               count(*) FILTER (country IS DISTINCT FROM 'ID') / count(*),
               count(*) FILTER (hour(created_date) < 4) / count(*),
               count(*) FILTER (quantity > 100) / count(*), count(*) FILTER (voucher_code <> '') / count(*)
           FROM stored_orders WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY user_id""",
    )
    result = learned.user_segments(spark, any_shop)
    assert tuples(result, "user_id", "order_count", *SHARE_COLUMNS) == expected
    if expected:
        buyers = result.toPandas()
        shares = buyers[list(SHARE_COLUMNS)]
        assert set(buyers.segment) == set(range(5))
        assert buyers.groupby(list(SHARE_COLUMNS)).segment.nunique().max() == 1
        within_cluster_sse = (
            ((shares - shares.groupby(buyers.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("kinds", [1, 4, 5, 6, 9])
def test_no_segment_is_empty_for_nearly_identical_buyers(spark, kinds):
    rows = [
        order(f"{kind}-{i}", user_id=f"U{kind}", country="SG" if i == 0 else "ID")
        for kind in range(kinds)
        for i in range(300 + kind if kind else 1)
    ]
    segments = tuples(segment_buyers(make_df(spark, rows, ORDERS.ddl)), "segment")
    assert set(segments) == {(segment,) for segment in range(min(kinds, 5))}


def test_segments_ignore_row_order(spark, sample_shop):
    orders = ShopData(spark, sample_shop).orders()
    assert tuples(segment_buyers(orders.repartition(7, "amount"))) == tuples(
        segment_buyers(orders)
    )


def test_forecast_covers_every_category_and_is_no_worse_than_seasonal_naive(
    spark, any_shop
):
    cases = Counter(
        fetch_rows(
            any_shop,
            """SELECT category, o.created_date::DATE FROM stored_orders o LEFT JOIN stored_products USING (product_id)
               WHERE status = 'frauds' AND o.created_date IS NOT NULL""",
        )
    )
    week = [FIRST_FORECAST_DAY + timedelta(days=offset) for offset in range(7)]
    categories = {category for category, day in cases if day < FIRST_FORECAST_DAY}

    forecast = tuples(learned.fraud_forecast(spark, any_shop))
    assert Counter(row[:2] for row in forecast) == Counter(
        (category, day) for category in categories for day in week
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in forecast)
    if sum(count for (_, day), count in cases.items() if day in week) >= 500:
        error = sum(
            abs(predicted - cases[category, day])
            for category, day, predicted in forecast
        )
        lag = timedelta(days=7)
        naive_error = sum(
            abs(cases[category, day - lag] - cases[category, day])
            for category, day, _ in forecast
        )
        assert error <= naive_error


def test_forecast_fits_trend_and_seasonality_ignoring_spikes_and_future_data(spark):
    def baseline_count(day: int) -> int:
        return (50 + day) * (2 if day % 7 == 5 else 1)

    start = datetime(2025, 1, 11)
    counts = {
        day: baseline_count(day) + (500 if day in (38, 43) else 0) for day in range(49)
    }
    rows = [
        order(f"{day}-{i}", created_date=start + timedelta(days=day), status="frauds")
        for day, count in counts.items()
        for i in range(count)
    ]
    forecast = forecast_cases(
        make_df(spark, rows, ORDERS.ddl),
        make_df(spark, [], PRODUCTS.ddl),
        FIRST_FORECAST_DAY,
    )
    assert [row[2] for row in tuples(forecast)] == pytest.approx(
        [baseline_count(day) for day in range(42, 49)], rel=0.03
    )


def test_forecast_weights_decay_with_age_and_tolerate_very_old_dates(spark):
    start = datetime.combine(FIRST_FORECAST_DAY, NOON.time())
    ages = {
        "steady": list(range(1, 99)) * 10,
        "old": [50],
        "older": [64],
        "ancient": [700_000],
    }
    rows = [
        order(
            f"{name}{n}",
            product_id=name,
            created_date=start - timedelta(days=age),
            status="frauds",
        )
        for name, days in ages.items()
        for n, age in enumerate(days)
    ]
    products = make_df(
        spark, [{"product_id": name, "category": name} for name in ages], PRODUCTS.ddl
    )
    forecast = forecast_cases(
        make_df(spark, rows, ORDERS.ddl), products, FIRST_FORECAST_DAY, days=1
    )
    predicted = dict(tuples(forecast, "category", "expected_cases"))
    assert (
        predicted["old"] == pytest.approx(2 * predicted["older"])
        and predicted["older"] > 0.001
    )
    assert (predicted["steady"], predicted["ancient"]) == pytest.approx((10, 0))


def test_every_order_has_anomaly_score_and_unique_rank(spark, any_shop):
    ranked = tuples(
        learned.order_anomaly_scores(spark, any_shop),
        "anomaly_rank",
        "anomaly_score",
        "order_id",
    )
    assert sorted(row[2:] for row in ranked) == fetch_rows(
        any_shop, "SELECT order_id FROM stored_orders ORDER BY 1"
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
    scores = [score for _, score, _ in ranked]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < math.inf for score in scores
    )


def test_anomaly_scores_detect_confirmed_fraud_missed_by_rules(spark, sample_shop):
    labels = dict(fetch_rows(sample_shop, load_sql_definition("shared/labels")))
    unflagged_df = learned.order_anomaly_scores(spark, sample_shop).where(
        "NOT rule_flagged"
    )
    labeled_rows = [
        (score, labels[key])
        for key, score in tuples(unflagged_df, "order_id", "anomaly_score")
        if key in labels
    ]
    assert roc_area(*map(list, zip(*labeled_rows))) > 0.7


def test_anomaly_scores_are_relative_to_user_and_product(spark):
    rows = [order(f"home{i}", user_id="homebody") for i in range(200)]
    rows += [order(f"away{i}", user_id="traveller", country="SG") for i in range(200)]
    rows += [
        order("abroad", user_id="homebody", country="SG"),
        order("cheap", user_id="homebody", product_id="P2"),
    ]
    products = [
        {"product_id": "P1", "price": 100_000},
        {"product_id": "P2", "price": 900_000},
    ]
    master_tables = make_df(spark, [], USERS.ddl), make_df(
        spark, products, PRODUCTS.ddl
    )
    scores = compute_anomaly_scores(make_df(spark, rows, ORDERS.ddl), *master_tables)
    top_anomalies = tuples(scores.where("anomaly_rank <= 2"), "order_id", "main_signal")
    assert top_anomalies == [
        ("abroad", "country_for_user"),
        ("cheap", "price_for_product"),
    ]


def test_non_positive_amounts_and_quantities_rank_as_top_anomalies(spark, sample_shop):
    non_positive_df = (
        ShopData(spark, sample_shop).orders().where("amount <= 0 OR quantity <= 0")
    )
    scores = learned.order_anomaly_scores(spark, sample_shop)
    ranks = [
        rank
        for (rank,) in tuples(scores.join(non_positive_df, "order_id"), "anomaly_rank")
    ]
    assert len(ranks) > 10 and max(ranks) < 0.02 * scores.count()


def test_suggests_at_most_five_ranked_rules(spark, any_shop):
    ranks = [
        row.rule_rank for row in learned.rule_suggestions(spark, any_shop).collect()
    ]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5


def test_top_suggested_rule_generalizes_to_held_out_orders(spark, sample_shop):
    top_rule = learned.rule_suggestions(spark, sample_shop).first()
    assert top_rule.held_out_frauds >= 10 and top_rule.held_out_lift > 2


@pytest.mark.parametrize(
    "rule",
    [
        "quantity >= 60 AND order_hour < 6",
        "order_hour >= 23",
        "quantity >= 125",
        "order_hour >= 14 AND order_hour < 16",
    ]
    + ["amount >= 1002500", r"category = 'kids\' toys'"],
)
def test_rule_mining_recovers_known_rule_from_noisy_labels(spark, rule):
    rng = np.random.default_rng(5)
    rows = [
        order(
            str(n),
            user_id=f"U{n}",
            quantity=int(rng.integers(1, 150)),
            created_date=NOON.replace(hour=n % 24),
        )
        | {"amount": 1_000_000 + n, "product_id": f"P{n % 7}"}
        for n in range(3000)
    ]
    orders = make_df(spark, rows, ORDERS.ddl)
    products = make_df(
        spark, [{"product_id": "P1", "category": "kids' toys"}], PRODUCTS.ddl
    )
    enriched_df = orders.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    matched_ids = {
        key
        for (key,) in tuples(
            enriched_df.withColumn("order_hour", hour("created_date")).where(rule),
            "order_id",
        )
    }
    matches_rule = [row["order_id"] in matched_ids for row in rows]
    reviews = [
        {
            "review_id": n,
            "order_id": str(n),
            "outcome": "fraud" if matches_rule[n] or rng.random() < 0.03 else "legit",
        }
        for n in range(3000)
    ]
    top_rule = suggest_rules(
        orders,
        make_df(spark, [], USERS.ddl),
        products,
        make_df(spark, reviews, REVIEW_DDL),
    ).first()
    assert set(top_rule.rule.split(" AND ")) == set(rule.split(" AND "))
    assert top_rule.held_out_precision == 1
