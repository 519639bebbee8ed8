"""Fraud signals that span multiple orders: velocity, country changes, split purchases and price outliers."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, try_multiply

from cartwarden.functions.numbers import total
from cartwarden.functions.rules import DEFAULT_POLICY, Policy, is_fraud, is_genuine
from cartwarden.functions.text import is_non_empty
from cartwarden.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, to_epoch_micros
from cartwarden.operators.joins import join_aggregate
from cartwarden.operators.ordered import (
    Lookback,
    compute_exact_percentiles,
    with_lookbacks,
    with_previous,
)
from cartwarden.workspace import materialize


def compute_order_velocity(orders: DataFrame) -> DataFrame:
    """Compute point-in-time velocity features for each order from the user's earlier orders.

    Orders with the same timestamp are excluded from each other's lookback windows.
    """
    events = orders.dropna(subset=["user_id", "created_date"]).select(
        "order_id",
        "user_id",
        "amount",
        to_epoch_micros(col("created_date")).alias("at"),
        lit(1).alias("orders"),
        is_fraud().cast("int").alias("frauds"),
    )
    lookbacks = {
        "orders_1h": Lookback("orders", MICROS_PER_HOUR),
        "orders_24h": Lookback("orders", MICROS_PER_DAY),
        "amount_24h": Lookback("amount", MICROS_PER_DAY),
        "prior_frauds": Lookback("frauds"),
    }
    return with_lookbacks(events, ["user_id"], "at", "order_id", lookbacks).select(
        "order_id", "user_id", *lookbacks
    )


def find_country_hops(
    orders: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find orders placed at most `max_gap` after the user's previous order and from a different country."""
    columns = ("order_id", "user_id", "country", "created_date")
    valid_orders = (
        orders.dropna(subset=["user_id", "created_date"])
        .filter(is_non_empty("country"))
        .select(*columns)
    )
    return (
        with_previous(
            valid_orders, ["user_id"], ["created_date", "order_id"], carry=["country"]
        )
        .filter(col("country") != col("previous.country"))
        .filter(col("created_date") <= col("previous.created_date") + max_gap)
        .select(
            *columns,
            col("previous.order_id").alias("previous_order_id"),
            col("previous.country").alias("previous_country"),
            col("previous.created_date").alias("previous_date"),
        )
    )


def find_split_night_orders(
    orders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find nights when a user's orders are individually within the night limits but together exceed a limit."""
    within_limits = (
        (col("quantity") > 0)
        & (col("amount") > 0)
        & ~policy.is_bulk()
        & ~policy.is_large()
    )
    return (
        orders.filter(col("user_id").isNotNull() & policy.is_night() & within_limits)
        .groupBy("user_id", to_date("created_date").alias("night"))
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("quantity_total"),
            F.sum("amount").alias("amount_total"),
            total("amount", where=is_genuine()).alias("passed_amount"),
        )
        .filter(
            (col("quantity_total") > policy.quantity_limit)
            | (col("amount_total") > policy.amount_limit)
        )
    )


def find_price_outliers(orders: DataFrame, factor: int = 2) -> DataFrame:
    """Find orders whose paid unit price is more than `factor` times above or below the product's exact median."""
    unit_prices = orders.filter(
        col("product_id").isNotNull() & (col("quantity") > 0) & (col("amount") > 0)
    ).select(
        "order_id",
        "product_id",
        "status",
        expr("amount div quantity").alias("paid_price"),
    )
    price_counts = materialize(
        unit_prices.groupBy("product_id", "paid_price").agg(
            count("*").alias("product_orders")
        ),
        "prices",
    )
    quantiles = {"median_price": Fraction(1, 2)}
    medians = compute_exact_percentiles(
        price_counts, ["product_id"], "paid_price", "product_orders", quantiles
    )
    paid = col("paid_price")
    median = col("median_price")
    return (
        join_aggregate(unit_prices, medians, "product_id")
        .filter(
            (try_multiply(paid, lit(factor)) < median)
            | (paid > try_multiply(median, lit(factor)))
        )
        .select(*unit_prices.columns, "median_price", "product_orders")
    )
