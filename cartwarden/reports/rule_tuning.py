"""Fraud rule evaluation, threshold backtesting and frequent pattern mining."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    hour,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy
from cartwarden.functions.text import is_non_empty
from cartwarden.plans.producer import with_prices
from cartwarden.reports.reviews import join_labels
from cartwarden.workspace import materialize


def _rule_flag_columns(policy: Policy) -> list[Column]:
    return [rule.fires.alias(rule.name) for rule in policy.rules()]


def compute_rule_flags(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one flag per rule for each order, plus the reasons of the triggered rules."""
    return orders.select(
        "order_id", *_rule_flag_columns(policy), policy.reasons().alias("reasons")
    )


def compute_rule_overlap(
    orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return order count, user count and total amount per combination of triggered rules, including none."""
    return orders.groupBy(*_rule_flag_columns(policy)).agg(
        count("*").alias("order_count"),
        count_distinct("user_id").alias("user_count"),
        total("amount").alias("amount_total"),
    )


def evaluate_rule_precision(
    orders: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute precision and recall against review labels for each rule and for all rules combined (`any_rule`)."""
    rule_conditions = {rule.name: rule.fires for rule in policy.rules()} | {
        "any_rule": policy.any_rule()
    }
    is_confirmed = col("confirmed")
    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count_if(is_flagged & is_confirmed).alias("true_positives"),
            count_if(is_flagged & ~is_confirmed).alias("false_positives"),
            count_if(~is_flagged & is_confirmed).alias("false_negatives"),
            total("amount", where=is_flagged & ~is_confirmed).alias(
                "blocked_legit_amount"
            ),
        )
        for name, is_flagged in rule_conditions.items()
    ]
    true_positives = col("true_positives")
    return (
        join_labels(orders, reviews)
        .agg(array(*rule_metrics).alias("scorecards"))
        .select(inline("scorecards"))
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def compute_prescreen_agreement(
    checkouts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate checkouts by day, the producer's prescreen flag and the status the consumer would assign."""
    return (
        with_prices(
            checkouts.dropna(subset=["quantity", "base_price", "created_date"]), policy
        )
        .groupBy(
            to_date("created_date").alias("order_day"),
            "prescreen",
            policy.status().alias("status"),
        )
        .agg(count("*").alias("order_count"), F.sum("amount").alias("amount_total"))
    )


def sweep_thresholds(
    orders: DataFrame,
    night_ends: Sequence[int] = (3, 4, 6),
    quantity_limits: Sequence[int] = (50, 100, 125),
    amount_limits: Sequence[int] = (50_000_000, 100_000_000, 200_000_000),
    voucher_limits: Sequence[int] = (1_000_000, 5_000_000, 10_000_000),
    current_policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest every threshold combination, reporting flagged totals and changes from the current policy.

    Orders between the same adjacent thresholds are classified alike by every combination. They are therefore
    pre-aggregated into buckets in one pass, and only those few buckets are evaluated against the grid.
    """
    grid = {
        "night_end": night_ends,
        "quantity_limit": quantity_limits,
        "amount_limit": amount_limits,
        "voucher_limit": voucher_limits,
    }
    limits = {
        name: [*values, getattr(current_policy, name)] for name, values in grid.items()
    }
    amount_boundaries = [limit + 1 for limit in limits["amount_limit"]] + limits[
        "voucher_limit"
    ]
    hour_bucket = _floor_to_step(hour("created_date"), [0, *limits["night_end"]])
    buckets = (
        orders.groupBy(
            when(~current_policy.is_foreign(), col("country")).alias("country"),
            when(is_non_empty("voucher_code"), "any").alias("voucher_code"),
            _floor_to_step(
                col("quantity"), [limit + 1 for limit in limits["quantity_limit"]]
            ).alias("quantity"),
            _floor_to_step(col("amount"), amount_boundaries).alias("amount"),
            hour_bucket.alias("hour"),
        )
        .agg(count("*").alias("orders"), F.sum("amount").alias("value"))
        .withColumn("created_date", expr("make_timestamp_ntz(1970, 1, 1, hour, 0, 0)"))
    )
    # Add an empty bucket so every combination appears in the result even when there are no orders.
    empty_bucket = orders.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("orders")
    )
    grid_rows = buckets.unionByName(empty_bucket, allowMissingColumns=True)
    for name, values in grid.items():
        sql_type = "int" if name == "night_end" else "bigint"
        grid_rows = grid_rows.withColumn(
            name, explode(lit(sorted(set(values))).cast(f"array<{sql_type}>"))
        )

    # Reuse the current policy's rules, reading the thresholds from each row's grid columns.
    is_flagged = replace(
        current_policy, **{name: col(name) for name in grid}
    ).any_rule()
    return grid_rows.groupBy(*grid).agg(
        total("orders", where=is_flagged).alias("flagged_orders"),
        total("value", where=is_flagged).alias("flagged_amount"),
        total("orders", where=is_flagged & ~current_policy.any_rule()).alias(
            "newly_flagged"
        ),
        total("orders", where=~is_flagged & current_policy.any_rule()).alias(
            "newly_cleared"
        ),
    )


def _floor_to_step(value: Column, steps: Sequence[int]) -> Column:
    """Round `value` down to the nearest step, or return `min(steps) - 1` if below all steps. Preserves nulls."""
    candidates = (
        when(value >= step, step) for step in sorted(set(steps), reverse=True)
    )
    return coalesce(*candidates, when(value.isNotNull(), min(steps) - 1))


def find_frequent_patterns(
    orders: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    min_support_percent: int = 1,
    min_orders: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find feature itemsets present in at least `min_support_percent` of confirmed fraud orders, with their lift.

    An order has at most one value for each of the five features, so a cube over them counts every itemset exactly.
    """
    features = {
        "bulk": when(policy.is_bulk(), "bulk"),
        "category": concat(lit("category="), "category"),
        "country": concat(lit("country="), "country"),
        "night": when(policy.is_night(), "night"),
        "voucher": when(is_non_empty("voucher_code"), "voucher"),
    }
    counts = (
        join_labels(orders, reviews)
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*(feature.alias(name) for name, feature in features.items()))
        .agg(
            count_if("confirmed").alias("fraud_orders"),
            count("*").alias("labelled_orders"),
        )
        .cube(*features)
        .agg(
            F.sum("fraud_orders").alias("fraud_orders"),
            F.sum("labelled_orders").alias("labelled_orders"),
            bit_count(grouping_id()).alias("left_out"),
        )
    )
    # Keep only rows whose nulls are all subtotals. Any other null is an absent feature, which is not a pattern.
    null_count = sum(col(name).isNull().cast("int") for name in features)
    itemsets = materialize(counts.filter(null_count == col("left_out")), "trait-sets")
    grand_total = itemsets.filter(col("left_out") == len(features)).select(
        struct("fraud_orders", "labelled_orders")
    )
    base_rate = col("overall.fraud_orders") / col("overall.labelled_orders")
    return (
        itemsets.withColumn("overall", grand_total.scalar())
        .filter((col("left_out") < len(features)) & (col("fraud_orders") >= min_orders))
        .filter(
            col("fraud_orders") * 100
            >= col("overall.fraud_orders") * min_support_percent
        )
        .select(
            concat_ws(" & ", *features).alias("pattern"),
            "fraud_orders",
            "labelled_orders",
            (col("fraud_orders") / col("labelled_orders") / base_rate).alias("lift"),
        )
    )
