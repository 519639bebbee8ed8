"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.functions.text import is_non_empty
from cartwarden.reports.common import with_order_day

_HEAVY_HITTER_COLUMNS = {
    "user": "user_id",
    "product": "product_id",
    "voucher": "voucher_code",
}
_MERGE_TASKS = 512


def build_daily_user_sketches(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build daily HyperLogLog sketches of `active` and `fraud` users (8 KB and 0.8% relative error by default)."""
    user_hash = xxhash64("user_id")
    return (
        with_order_day(orders.filter(col("user_id").isNotNull()))
        .groupBy("order_day")
        .agg(
            hll_sketch_agg(user_hash, lg_config_k).alias("active"),
            hll_sketch_agg(when(is_fraud(), user_hash), lg_config_k).alias("fraud"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active users, fraud users and rolling seven-day fraud users for each day with a sketch."""
    is_sketch_day = col("days_later") == 0

    def estimate_cardinality(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("order_day", "days_later").alias("order_day"))
        .agg(
            bool_or(is_sketch_day).alias("has_orders"),
            estimate_cardinality(when(is_sketch_day, col("active"))).alias(
                "active_users"
            ),
            estimate_cardinality(when(is_sketch_day, col("fraud"))).alias(
                "fraud_users"
            ),
            estimate_cardinality(col("fraud")).alias("fraud_users_7d"),
        )
        .filter("has_orders")
        .drop("has_orders")
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    products: DataFrame,
    accuracy: int = 2000,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate amount percentiles by category and night/day, with a relative rank error of at most 1/accuracy."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        orders.dropna(subset=["amount", "created_date"])
        .select("product_id", "amount", policy.is_night().alias("is_night"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "is_night")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("amount", list(quantiles.values()), accuracy).alias(
                "amounts"
            ),
        )
        .withColumns(
            {name: col("amounts")[index] for index, name in enumerate(quantiles)}
        )
        .drop("amounts")
    )


def find_heavy_hitters(
    orders: DataFrame, guaranteed_support: float = 0.002, min_support: float = 0.001
) -> DataFrame:
    """Find the most frequent users, products and vouchers in fraud orders using fixed-size frequent-items sketches.

    A value's support is the fraction of fraud orders it appears in. Values at or above `guaranteed_support` are
    always reported, and values below `min_support` never are.
    """
    error_margin = (guaranteed_support - min_support) / 2
    # The sketch's error is less than 3.5 / max_items of the row count, so this size keeps it well within the margin.
    max_items = math.ceil(5 / error_margin)
    # At most 1 / min_support values can reach min_support. Null and empty values are counted too, then filtered out.
    top_k = min(max_items, math.ceil(1 / min_support))
    sketch_exprs = (
        f"approx_top_k_accumulate({column}, {max_items}) AS `{kind}`"
        for kind, column in _HEAVY_HITTER_COLUMNS.items()
    )
    return (
        orders.filter(is_fraud())
        # Merge in two stages so that no single task receives the sketches from every partition.
        .groupBy((spark_partition_id() % _MERGE_TASKS).alias("merge_task"))
        .agg(count("*").alias("cases"), *map(expr, sketch_exprs))
        .unpivot("cases", list(_HEAVY_HITTER_COLUMNS), "kind", "sketch")
        .groupBy("kind")
        .agg(
            F.sum("cases").alias("all_cases"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {top_k})"
            ).alias("top"),
        )
        .select(
            "kind", "all_cases", inline("top").alias("key_value", "estimated_cases")
        )
        .filter(
            is_non_empty("key_value")
            & (
                col("estimated_cases")
                >= col("all_cases") * (min_support + error_margin)
            )
        )
        .drop("all_cases")
    )
