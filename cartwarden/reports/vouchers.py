"""Voucher usage and discount cost reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    to_date,
    when,
)

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud
from cartwarden.functions.text import is_non_empty
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.plans.producer import with_prices


def summarize_voucher_usage(
    orders: DataFrame, vouchers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize total, repeat, small-order and post-expiry usage for each stored or redeemed voucher code."""
    redemptions = orders.filter(is_non_empty("voucher_code"))
    user_counts = (
        redemptions.filter(col("user_id").isNotNull())
        .groupBy("voucher_code", "user_id")
        .count()
        .groupBy("voucher_code")
        .agg(
            count("*").alias("user_count"),
            count_if(col("count") >= 2).alias("repeat_users"),
        )
    )
    # Expiry depends only on the date, so pre-aggregate to one row per code and day to avoid join skew on public codes.
    daily_usage = redemptions.groupBy(
        "voucher_code", to_date("created_date").alias("order_day")
    ).agg(
        count("*").alias("order_count"),
        count_if(policy.is_small()).alias("small_orders"),
        count_if(is_fraud()).alias("fraud_cases"),
        F.sum("amount").alias("amount_total"),
    )
    usage = (
        daily_usage.join(
            vouchers.select("voucher_code", "valid_until"), "voucher_code", "left"
        )
        .groupBy("voucher_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "order_count",
                    "small_orders",
                    "fraud_cases",
                    "amount_total",
                )
            ),
            total("order_count", where=col("order_day") > col("valid_until")).alias(
                "expired_orders"
            ),
        )
        .join(user_counts, "voucher_code", "left")
    )
    voucher_terms = vouchers.select(
        "voucher_code", lit(True).alias("is_known"), "discount_type"
    )
    count_cols = (
        "order_count",
        "user_count",
        "repeat_users",
        "small_orders",
        "expired_orders",
        "fraud_cases",
    )
    report = voucher_terms.join(usage, "voucher_code", "full").select(
        *voucher_terms.columns, *count_cols, "amount_total"
    )
    return report.fillna(0).fillna(False)


def compute_discount_gap(checkouts: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Compute the difference between the granted and promised discount for each voucher.

    Pricing applies a flat 10% discount regardless of the voucher's terms. Only checkouts with a positive gross
    price and a voucher with a `PERCENT` or `FIXED` value are included. The promised discount is rounded down and
    capped at the gross price.
    """
    voucher_terms = vouchers.filter(
        col("discount_type").isin("PERCENT", "FIXED")
        & col("discount_value").isNotNull()
    )
    percent_sql = "least(100, greatest(0, discount_value))"
    promised_discount = when(
        col("discount_type") == "PERCENT",
        expr(f"gross div 100 * {percent_sql} + gross % 100 * {percent_sql} div 100"),
    ).otherwise(least("gross", greatest(lit(0), "discount_value")))
    group_keys = ("voucher_code", "discount_type", "discount_value")
    discounts = (
        with_prices(checkouts.filter(is_non_empty("voucher_code")))
        .filter(col("gross") > 0)
        .join(voucher_terms.select(*group_keys), "voucher_code")
        .select(
            *group_keys,
            (col("gross") - col("amount")).alias("granted"),
            promised_discount.alias("promised"),
        )
    )
    # The optimizer barrier lets the join split partitions skewed by a public code. Without it, the aggregation
    # would require all rows for that code in one task.
    return (
        add_optimizer_barrier(discounts)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("checkout_count"),
            F.sum("granted").alias("granted_discount"),
            F.sum("promised").alias("promised_discount"),
        )
        .withColumn(
            "excess_discount", col("granted_discount") - col("promised_discount")
        )
    )
